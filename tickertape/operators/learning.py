"""Models over per-ticker return features: k-means profiles and a direction classifier.

Features are computed by Spark per ticker or per bar. K-means runs Lloyd's
rounds as distributed steps: each round assigns every ticker to its nearest
centre in one projection and recomputes the k centres in one aggregate; only
the k centres (a bounded list) return to the driver between rounds. Each
round's assignments are checkpointed to the session's shared folder to cut
lineage. The classifier is Spark ML logistic regression trained on bars before
a cut-off date and scored on every bar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertape.operators.returns import is_index
from tickertape.session import run_dir, shared_dir
from tickertape.sources.releases import Release


def return_profiles(fact: DataFrame, min_obs: int = 60) -> DataFrame:
    """Mean and sample volatility of daily returns per stock with enough observations."""
    r = F.col("daily_return_pct").cast("double")
    feats = fact.where(~is_index()).groupBy("ticker").agg(
        F.count(r).alias("_n"), F.avg(r).alias("mean_return"), F.stddev_samp(r).alias("volatility"))
    return feats.where(F.col("_n") >= min_obs).drop("_n")


def _standardised(feats: DataFrame) -> DataFrame:
    m, v = F.col("mean_return"), F.col("volatility")
    stats = feats.agg(F.avg(m).alias("a"), F.stddev_pop(m).alias("b"), F.avg(v).alias("c"), F.stddev_pop(v).alias("d"))
    a, b, c, d = (stats.select(x).scalar() for x in "abcd")
    z = lambda col, mu, sd: F.when(sd > 0, (col - mu) / sd).otherwise(F.lit(0.0))
    return feats.select("ticker", m, v, z(m, a, b).alias("_z1"), z(v, c, d).alias("_z2"))


def _nearest(centres: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre; equal distances go to the lower index."""
    options = [F.struct((F.pow(F.col("_z1") - x, 2) + F.pow(F.col("_z2") - y, 2)).alias("d"), F.lit(j).alias("j"))
               for j, (x, y) in enumerate(centres)]
    return F.array_min(F.array(*options))["j"]


def _centres(assigned: DataFrame, previous: list[tuple[float, float]]) -> list[tuple[float, float]]:
    rows = {r["cluster"]: (r["x"], r["y"]) for r in
            assigned.groupBy("cluster").agg(F.avg("_z1").alias("x"), F.avg("_z2").alias("y")).collect()}
    return [rows.get(j, c) for j, c in enumerate(previous)]


def kmeans_return_profiles(fact: DataFrame, k: int = 5, max_rounds: int = 100) -> DataFrame:
    """Lloyd's k-means on standardised (mean, volatility), seeded by the first tickers by symbol."""
    spark = fact.sparkSession
    shared_dir(spark)
    z = _standardised(return_profiles(fact)).checkpoint()
    seeds = z.orderBy("ticker").limit(k).select("_z1", "_z2").collect()
    centres = [(r["_z1"], r["_z2"]) for r in seeds]
    if not centres:
        return z.select("ticker", F.lit(0).alias("cluster"), "mean_return", "volatility", F.lit(0.0).alias("distance")).limit(0)
    assigned = z.withColumn("cluster", _nearest(centres)).checkpoint()
    centres = _centres(assigned, centres)
    for _ in range(max_rounds - 1):
        nxt = assigned.withColumn("_prev", F.col("cluster")).withColumn("cluster", _nearest(centres)).checkpoint()
        changed = nxt.where(F.col("_prev") != F.col("cluster")).count()
        assigned = nxt.drop("_prev")
        centres = _centres(assigned, centres)
        if changed == 0:
            break
    cx = F.element_at(F.array(*[F.lit(x) for x, _ in centres]), F.col("cluster") + 1)
    cy = F.element_at(F.array(*[F.lit(y) for _, y in centres]), F.col("cluster") + 1)
    distance = F.sqrt(F.pow(F.col("_z1") - cx, 2) + F.pow(F.col("_z2") - cy, 2))
    return assigned.select("ticker", F.col("cluster").cast("int"), "mean_return", "volatility", distance.alias("distance"))


FEATURES = ["r0", "r1", "r2", "r3", "r4", "gap30", "trend", "range_pct", "vol_ratio"]


def direction_features(fact: DataFrame) -> DataFrame:
    """Per-bar features from the last five returns, trend, range and volume; label from the next return."""
    w = Window.partitionBy("ticker").orderBy(F.col("price_date").asc_nulls_last())
    r = F.col("daily_return_pct").cast("double")
    c = F.col("close_price").cast("double")
    feats = fact.select(
        "ticker", "price_date",
        *[F.coalesce(F.lag(r, i).over(w), F.lit(0.0)).alias(f"r{i}") for i in range(5)],
        F.coalesce(F.try_divide(F.col("price_vs_ma30").cast("double"), c), F.lit(0.0)).alias("gap30"),
        F.coalesce(F.try_divide(F.col("ma_7").cast("double"), F.col("ma_30").cast("double")) - 1, F.lit(0.0)).alias("trend"),
        F.coalesce(F.try_divide(F.col("price_range").cast("double"), c), F.lit(0.0)).alias("range_pct"),
        F.coalesce(F.try_divide(F.col("volume").cast("double"), F.col("avg_volume_30").cast("double")), F.lit(1.0)).alias("vol_ratio"),
        F.lead(r, 1).over(w).alias("_next"))
    label = F.when(F.col("_next").isNotNull(), (F.col("_next") > 0).cast("double"))
    return feats.withColumn("label", label).drop("_next")


def return_direction_classifier(fact: DataFrame, train_before: dt.date) -> DataFrame:
    """Train on labelled bars dated before ``train_before`` and score every bar.

    Scaling, training and scoring each read all features, so these are stored.
    """
    spark = fact.sparkSession
    data = Release(spark, run_dir(spark, "direction-features")).write("bars", direction_features(fact))
    train = data.where(F.col("label").isNotNull() & (F.col("price_date") < F.lit(train_before)))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train)
    scored = model.transform(data)
    return scored.select(
        "ticker", "price_date",
        F.when(F.col("price_date") < F.lit(train_before), F.lit("train")).otherwise(F.lit("test")).alias("sample"),
        (F.col("label") == 1).alias("next_return_positive"),
        vector_to_array("probability")[1].alias("probability_up"),
        (F.col("prediction") == 1).alias("predicted_up"))
