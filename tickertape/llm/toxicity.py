"""Toxic passages by maximum-scoring segments of word log-odds, and a calibrated document score.

Words are compared by their stems; scripts without spaces are read in overlapping groups of letters.
Labelled documents give each stem its log-odds of standing in toxic text, shrunk by a Dirichlet
prior. A linear scan over a text then finds every segment whose scores add up to more than chance
allows, by the extreme-value law of such maxima.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.llm.tables import read_table, record

#: Letters of a word's stems. Inflected words share them; the longer one tells more.
STEMS = (8, 5)
#: What every word without a score costs a segment, so that chance words don't join up.
DRIFT = 0.1
#: Letters and marks of scripts that put no spaces between words: Chinese and Japanese, whose words
#: are mostly of two letters, and Thai, Lao, Burmese and Khmer, whose words are longer.
SHORT_WORDS = "\u3005-\u3007\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
LONG_WORDS = "\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u0edc-\u0edf\u1000-\u103f\u1050-\u108f\u1780-\u17d3"
UNSPACED = re.compile(f"[{SHORT_WORDS}{LONG_WORDS}]")
RUN = re.compile(rf"([{SHORT_WORDS}]+)|([{LONG_WORDS}]+)|[^\W\d_{SHORT_WORDS}{LONG_WORDS}]+")
PASSAGE = record(start=T.IntegerType(), end=T.IntegerType(), evidence=T.DoubleType())


def words_of(text: str | None) -> list[str]:
    """Runs of letters; in scripts without spaces, every two or four neighbouring letters of a run."""
    text = (text or "").lower()
    if text.isascii() or not UNSPACED.search(text):
        return re.findall(r"[^\W\d_]+", text)
    words = []
    for run in RUN.finditer(text):
        n = {1: 2, 2: 4}.get(run.lastindex, len(run[0]))
        words += [run[0][i:i + n] for i in range(max(len(run[0]) - n, 0) + 1)]
    return words


def stems(text: str | None) -> set[str]:
    return {w[:n] for w in set(words_of(text)) for n in STEMS}


def segments(scores: np.ndarray, places: np.ndarray, drift: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments: first word, last word, score, in one pass.

    Words at places have the given positive scores; every other word costs drift. A segment is
    extended while the cost of the gap is less than what either side would lose by it.
    """
    stack: list[list] = []  # start, end, sum before the segment, sum after it
    total, last = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        total -= drift * (place - last - 1)
        current = [place, place, total, total + score]
        total, last = total + score, place
        while stack:
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= current[2]:
                k -= 1
            if k < 0 or stack[k][3] >= current[3]:
                break
            current[0], current[2] = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append(current)
    return [(s, e, after - before) for s, e, before, after in stack]


def passages(text: str | None, lexicon: dict[str, float], rate: float) -> list[tuple[int, int, float]]:
    """Significant passages: first and last word, and the evidence against chance.

    By the extreme-value law, a text of n words holds about n * exp(-rate * score) segments of a
    score by chance. The evidence is minus the logarithm of that number, and positive here.
    """
    words, (long, short) = words_of(text), STEMS
    hits = [(i, score) for i, w in enumerate(words) if (score := lexicon.get(w[:long]) or lexicon.get(w[:short]))]
    if not hits:
        return []
    places, scores = np.array([h[0] for h in hits]), np.array([h[1] for h in hits])
    found = ((s, e, rate * score - math.log(len(words))) for s, e, score in segments(scores, places, DRIFT))
    return [(s, e, evidence) for s, e, evidence in found if evidence > 0]


def chance_rate(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive rate at which exp(rate * score) averages 1 over the words of clean text."""
    low, high = 0.0, 10.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = (shares * np.exp(rate * scores)).sum() + (1 - shares.sum()) * math.exp(-rate * DRIFT)
        low, high = (rate, high) if mean < 1 else (low, rate)
    return max(low, 1e-3)


def labelled(docs: DataFrame, labels: DataFrame, max_labels: int) -> DataFrame:
    """Texts with their label, one row for each distinct text, from at most max_labels labels."""
    rows = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_id"), "toxic")
    rows = F.broadcast(rows.orderBy(F.xxhash64("_id"), "_id").limit(max_labels))
    known = docs.join(rows, docs["doc_id"] == F.col("_id"))
    single = known.groupBy(F.xxhash64("text")).agg(F.min("_id").alias("_id"), F.max_by("toxic", "_id").alias("toxic"))
    return docs.join(F.broadcast(single.select("_id", "toxic")), docs["doc_id"] == F.col("_id")).select("text", "toxic")


def fit_lexicon(known: DataFrame, prior: float, significance: float, max_terms: int) -> tuple[dict[str, float], float]:
    """Scores of the stems that mark toxic text, and the chance rate of their segments."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, texts in batch.groupby("toxic")["text"]:
                counts = Counter(w for t in texts for w in stems(t))
                yield pd.DataFrame({"stem": list(counts), "toxic": int(toxic), "n": list(counts.values())})

    counts = known.mapInPandas(count, record(stem=T.StringType(), toxic=T.IntegerType(), n=T.LongType()))
    counts = counts.groupBy("stem").agg(*[F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)).alias(c) for k, c in ((1, "y1"), (0, "y0"))])
    counts = counts.checkpoint()
    n1, n0 = (float(v or 0) for v in counts.agg(F.sum("y1"), F.sum("y0")).first())
    if not n1 or not n0:
        return {}, 1.0
    # Half a word more for every stem keeps the variance of unseen ones finite.
    a = 0.5 + prior * (F.col("y1") + F.col("y0")) / (n1 + n0)
    odds = lambda y, n: F.log((F.col(y) + a) / (n + prior - F.col(y) - a))
    scored = counts.withColumn("score", odds("y1", n1) - odds("y0", n0)).withColumn("z", F.col("score") / F.sqrt(1 / (F.col("y1") + a) + 1 / (F.col("y0") + a)))
    terms = scored.filter((F.col("z") > significance) & (F.col("score") > 2)).orderBy(F.desc("z"), "stem").limit(max_terms).collect()
    share = np.array([(t["y0"] + 0.5) / (n0 + 1) for t in terms])
    return {t["stem"]: t["score"] for t in terms}, chance_rate(np.array([t["score"] for t in terms]), share)


def fit_curve(rows: list) -> tuple[float, float]:
    """Logistic curve over the evidence, from counts of labels at each rounded value.

    One clean text without evidence and one toxic text with much are added, so that the curve
    rises whatever the labels are.
    """
    x = np.array([0.0, 20.0, *[r["x"] for r in rows]])
    n = np.array([1.0, 1.0, *[r["n"] for r in rows]])
    y = np.array([0.0, 1.0, *[r["toxic"] for r in rows]])
    design, weights = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = design.T @ (design * (n * p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(hessian, design.T @ (y - n * p) - 1e-3 * weights), -2, 2)
    return float(weights[0]), max(float(weights[1]), 1e-3)


def toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 200_000, prior: float = 500.0,
             significance: float = 3.0, max_terms: int = 50_000) -> DataFrame:
    """doc_id, score, passages: the toxicity of every document and where it lies.

    labels        doc_id and toxic (0 or 1); the rows to learn from
    max_labels    labelled documents used to fit the model, the smallest by a hash of doc_id
    prior         weight of the Dirichlet prior, in words
    significance  standard deviations by which a stem's log-odds must exceed 0
    max_terms     stems in the model

    Texts that are NULL, empty or without scored words have no passages and share the lowest
    score. Without labels of both kinds there are no scored words. Repeated rows are scored
    each. An empty table gives an empty result. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    known = labelled(docs, labels, max_labels)
    lexicon, rate = fit_lexicon(known, prior, significance, max_terms)
    find = F.pandas_udf(lambda texts: pd.Series([passages(t, lexicon, rate) for t in texts]), T.ArrayType(PASSAGE))
    evidence = F.aggregate("passages", F.lit(0.0), lambda total, p: total + p["evidence"])
    known = known.withColumn("passages", find("text")).select("toxic", F.least(F.round(2 * evidence) / 2, F.lit(100.0)).alias("x"))
    base, slope = fit_curve(known.groupBy("x").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect())
    return docs.select("doc_id", find("text").alias("passages")).select("doc_id", (1 / (1 + F.exp(-(base + slope * evidence)))).alias("score"), "passages")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    The fifth whose crc32 of the doc_id divides by 5 is held out, to measure the model on.
    """
    held_out = lambda column: F.coalesce(F.crc32(F.col(column).cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, data_dir, "labels").filter(~held_out("doc_id"))
    scored = toxicity(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
