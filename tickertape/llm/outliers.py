"""Quality rules from text statistics, with a robust test for multivariate outliers.

Every document gets simple statistics of its words and lines. Fixed rules reject short
and repetitive texts. The rest are compared with the documents of their own language and
source: a minimum-covariance-determinant (MCD) estimate describes the dense core of the
group, and a document far from it by Mahalanobis distance is rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.llm.tables import WORD, read_table, record, stored

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_marked_words", "n_capital_words"]
#: Smallest standard deviation taken for each transformed statistic (see ``features``).
#: More than half of a group may share one value, which alone would give a variance of 0.
FLOORS = [0.06, 0.05, 0.06, 0.06, 0.20, 0.20]


def repeated_words(words: list[str]) -> int:
    """Words inside any three-word window that occurs twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def count_text(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), len(words) - sum(map(str.isalnum, words)), sum(map(str.isupper, words)))


@F.pandas_udf(record(**dict.fromkeys(COUNTS, T.LongType())))
def text_counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_text(t) for t in texts], columns=COUNTS, dtype="int64")


def features() -> list[Column]:
    """The statistic vector: shares under a square root, which evens out their spread."""
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return [F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
            share("n_symbols", "word_chars"), share("n_marked_words", "n_words"), share("n_capital_words", "n_words"),
            share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words")]


def chi_square(p: float, degrees: int) -> float:
    """Quantile of the chi-square distribution by Wilson and Hilferty's cube rule."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(p) * spread**0.5) ** 3


def pools(measured: DataFrame, min_group: int) -> DataFrame:
    """The pool whose estimate judges each language and source.

    A source with fewer than min_group documents in a language shares a pool with the other
    small sources of the language, and a language too small for that with other languages.
    """
    groups = measured.groupBy("lang", "source").agg(F.count("*").alias("n"))
    groups = groups.withColumn("small", F.col("n") < min_group)
    groups = groups.withColumn("n_lang", F.sum("n").over(Window.partitionBy("lang", "small")))
    return groups.select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        F.when(~F.col("small"), F.xxhash64(F.lit("source"), "lang", "source"))
        .when(F.col("n_lang") >= min_group, F.xxhash64(F.lit("language"), "lang")).otherwise(F.lit(0)).alias("pool"))


def moments(width: int) -> list[Column]:
    """Count, sums and sums of products of the vector x, as one mergeable aggregate row."""
    x = [F.col("x")[i] for i in range(width)]
    return [F.count("*").alias("n"), F.array(*[F.sum(v) for v in x]).alias("sums"),
            F.array(*[F.sum(a * b) for a in x for b in x]).alias("products")]


@F.pandas_udf(record(center=T.ArrayType(T.DoubleType()), whiten=T.ArrayType(T.DoubleType())))
def estimate(n: pd.Series, sums: pd.Series, products: pd.Series) -> pd.DataFrame:
    """Mean and whitening matrix of each pool's core, one row per pool."""
    rows = []
    for count, s, ss in zip(n, sums, products):
        mean = np.asarray(s) / count
        cov = np.asarray(ss).reshape(len(s), -1) / count - np.outer(mean, mean)
        cov = (cov + cov.T) / 2 + np.diag(np.square(FLOORS))
        rows.append((mean, np.linalg.inv(np.linalg.cholesky(cov)).ravel()))
    return pd.DataFrame(rows, columns=["center", "whiten"])


def distance(width: int) -> Column:
    """Squared Mahalanobis distance of x from center, as plain column arithmetic."""
    offset = [F.col("x")[i] - F.col("center")[i] for i in range(width)]
    rows = [sum(F.col("whiten")[k * width + i] * offset[i] for i in range(k + 1)) for k in range(width)]
    return sum(r * r for r in rows)


def robust_outliers(docs: DataFrame, core: float = 0.75, tail: float = 1e-6, min_group: int = 200,
                    steps: int = 6) -> DataFrame:
    """One row per document with its counts, the fixed rules' verdict and the outlier verdict.

    core       share of a pool's documents that its estimate describes
    tail       share of a normally distributed pool that would be rejected
    min_group  documents below which a source is judged with others (see ``pools``)
    steps      concentration steps; each refits the estimate to the closest core of the pool

    The search starts from medians and median deviations and each step lowers the
    determinant. A step is one aggregation: distances fall into narrow bins, each bin keeps
    its moments, and the nearest bins that hold the core are added up. So neither a hot
    source nor a long text is ever gathered in one task.

    A NULL or empty text has no words and fails the fixed rules. NULL languages and sources
    are values of their own. Repeated rows are judged alike, one result row each. A pool with
    fewer than min_group documents in all is too small to judge and keeps its documents.
    An empty table gives an empty result. Other columns are ignored.
    """
    counted = docs.select("doc_id", "lang", "source", text_counts("text").alias("c")).select("doc_id", "lang", "source", "c.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(counted.withColumn("base_failed", failed).withColumn("x", F.array(*features())), "text-counts")
    width = len(FLOORS)

    passed = measured.filter(~F.col("base_failed"))
    pool = stored(pools(passed, min_group), "pools")
    same = measured["lang"].eqNullSafe(pool["_lang"]) & measured["source"].eqNullSafe(pool["_source"])
    pooled = measured.join(pool, same, "left").drop("_lang", "_source")
    candidates = pooled.filter(~F.col("base_failed")).select("pool", "x")

    medians = candidates.groupBy("pool").agg(
        F.count("*").alias("size"), F.array(*[F.percentile_approx(F.col("x")[i], 0.5) for i in range(width)]).alias("center"))
    medians = stored(medians, "medians")
    spread = candidates.join(medians, "pool").groupBy("pool", "size", "center").agg(F.array(*[
        1.4826 * F.percentile_approx(F.abs(F.col("x")[i] - F.col("center")[i]), 0.5) + FLOORS[i] for i in range(width)]).alias("mad"))
    diagonal = F.array(*[1 / F.col("mad")[k] if i == k else F.lit(0.0) for k in range(width) for i in range(width)])
    fit = stored(spread.select("pool", "size", "center", diagonal.alias("whiten")), "start")

    reached = Window.partitionBy("pool").orderBy("bin")
    for step in range(steps):
        binned = candidates.join(fit, "pool").withColumn("bin", F.floor(32 * F.log2(distance(width) + 1e-3)))
        binned = binned.groupBy("pool", "size", "bin").agg(*moments(width))
        nearest = binned.withColumn("before", F.sum("n").over(reached) - F.col("n")).filter(F.col("before") < core * F.col("size"))
        total = nearest.groupBy("pool", "size").agg(
            F.sum("n").alias("n"), F.max("bin").alias("edge"),
            *[F.array(*[F.sum(F.col(c)[i]) for i in range(k)]).alias(c) for c, k in (("sums", width), ("products", width**2))])
        fit = stored(total.withColumn("fit", estimate("n", "sums", "products")).select("pool", "size", "edge", "fit.*"), f"core-{step}")

    # The core's outermost distance under the last but one fit sets the scale of the distances.
    scale = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), (F.col("edge") + 1) / 32) / chi_square(core, width))
    judged = pooled.join(fit, "pool", "left").withColumn("distance", F.sqrt(distance(width) / scale))
    near = (F.col("size") < min_group) | (F.col("distance") <= chi_square(1 - tail, width) ** 0.5)
    return judged.select("doc_id", *COUNTS[:5], "base_failed",
                         (~F.col("base_failed") & F.coalesce(near, F.lit(True))).alias("kept"), "lang", "source", "distance")


def document_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict of every document."""
    return robust_outliers(read_table(spark, data_dir, "documents"))
