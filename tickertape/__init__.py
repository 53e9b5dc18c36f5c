"""tickertape: daily market-bar analytics on Spark.

Loads and cleans landed OHLCV bars, computes returns, moving averages and
momentum signals per ticker, publishes a price fact and a ticker dimension,
checks them for missing, duplicate, unexpected and stale data, and answers
snapshot, time-series and summary questions. Every operator is a function
from DataFrames to a DataFrame built on Spark's own operators.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
