"""Removal of passages that repeat across documents, in chunks of whole lines.

Texts are cut into chunks of lines where the content says so: a rolling hash over the last
line hashes decides whether a chunk ends, so an inserted line moves only the cuts next to it
and a repeated passage is cut alike wherever it stands. A chunk found again, anywhere in the
corpus, is compared byte by byte with its first occurrence and then removed.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.llm.tables import read_table, record, stored

CHUNK = record(start=T.IntegerType(), lines=T.IntegerType(), words=T.IntegerType(), text=T.StringType())
MASK = (1 << 64) - 1
#: Parts over which the occurrences of one chunk are spread in joins, and the occurrences from
#: which its text is copied to all of them.
PARTS, COMMON = 32, 1000


def line_hash(line: str) -> int:
    return int.from_bytes(hashlib.blake2b(line.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


def cut_lines(text: str | None, long_line: int, window: int, rarity: int) -> list[tuple[int, int, int, str]]:
    """The chunks of a text: first line, number of lines, number of words, text.

    The rolling hash covers the last ``window`` lines of the chunk so far. One line in
    ``rarity`` ends a chunk. A line of long_line words or more is a chunk by itself.
    """
    chunks, held, hashes, words = [], [], [], 0
    lines = text.split("\n") if text else []

    def close(end: int) -> None:
        if held:
            chunks.append((end - len(held), len(held), words, "\n".join(held)))

    for i, line in enumerate(lines):
        n = len(line.encode("utf-8", "surrogatepass").split())
        if n >= long_line:
            close(i)
            chunks.append((i, 1, n, line))
            held, hashes, words = [], [], 0
            continue
        held.append(line)
        hashes.append(line_hash(line))
        words += n
        rolling = 0
        for h in hashes[-window:]:
            rolling = (rolling * 0x9E3779B97F4A7C15 + h) & MASK
        if (rolling >> 32) % rarity == 0:
            close(i + 1)
            held, hashes, words = [], [], 0
    close(len(lines))
    return chunks


def repeated_chunks(docs: DataFrame, min_words: int = 25, long_line: int = 8, window: int = 2, rarity: int = 2) -> DataFrame:
    """Later occurrences of repeated passages: doc_id, text_hash, start, lines, words, first_doc.

    Neighbouring repeated chunks form one passage. Only passages of min_words words or more are
    listed, so that short headings stay. The first occurrence of a chunk, by doc_id and then
    line, is not listed.
    """
    chunks = F.pandas_udf(lambda texts: pd.Series([cut_lines(t, long_line, window, rarity) for t in texts]), T.ArrayType(CHUNK))
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(chunks("text")).alias("c")).select("doc_id", "text_hash", "c.*")
    part = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(PARTS)).cast("int")
    found = stored(found.withColumn("hash", F.xxhash64("text")).withColumn("part", part), "chunks")
    at = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "start")
    # Each chunk's first occurrence goes to the parts that have the chunk, and to no others.
    used = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("part")))
    firsts = found.groupBy("hash").agg(F.count("*").alias("n"), F.min(at).alias("first"), used.alias("used")).filter("n > 1")
    every = F.sequence(F.lit(0), F.lit(PARTS - 1))
    firsts = firsts.select("hash", "n", "first", F.explode(F.filter(every, lambda i: F.getbit("used", i) == 1)).alias("part"))
    again = found.join(firsts, ["hash", "part"]).withColumn("is_first", at == F.col("first"))
    again = stored(again.drop("first").withColumn("part", F.when(F.col("n") > COMMON, F.col("part")).otherwise(0)), "repeated")
    originals = again.filter("is_first").dropDuplicates(["hash"]).select(
        "hash", F.explode(F.when(F.col("n") > COMMON, every).otherwise(F.array(F.lit(0)))).alias("part"),
        F.col("text").alias("first_text"), F.col("doc_id").alias("first_doc"))
    repeats = again.filter("NOT is_first").join(originals, ["hash", "part"]).filter("text = first_text")
    repeats = repeats.select("doc_id", "text_hash", "start", "lines", "words", "first_doc").dropDuplicates(["doc_id", "text_hash", "start"])
    # The first line less the lines repeated before it is the same for neighbouring chunks.
    before = Window.partitionBy("doc_id", "text_hash").orderBy("start")
    repeats = repeats.withColumn("passage", F.col("start") + F.col("lines") - F.sum("lines").over(before))
    whole = Window.partitionBy("doc_id", "text_hash", "passage")
    return repeats.withColumn("_total", F.sum("words").over(whole)).filter(F.col("_total") >= min_words).drop("passage", "_total")


def without_repeats(docs: DataFrame, min_words: int = 25, **cut) -> DataFrame:
    """docs with repeated chunks cut from their texts, and the column removed_words added.

    Removing every line leaves an empty text. A NULL text stays NULL. Repeated rows (equal
    doc_id and text) are one document: all of them keep or lose the same lines. Texts with
    equal doc_id but different content are different documents. A NULL doc_id comes last when
    first occurrences are chosen. Columns of the table keep their values; one that is called
    removed_words is replaced.
    """
    repeats = repeated_chunks(docs.select("doc_id", "text"), min_words, **cut)
    cuts = repeats.groupBy("doc_id", "text_hash").agg(
        F.sum("words").alias("_words"), F.collect_set(F.struct("start", "lines")).alias("_cuts"))
    cuts = cuts.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_words", "_cuts")
    dropped = F.flatten(F.transform("_cuts", lambda c: F.sequence(c["start"], c["start"] + c["lines"] - 1)))
    lines = F.split("text", "\n", -1)
    kept = F.filter(F.transform(lines, lambda line, i: F.when(~F.array_contains(F.col("_drop"), i), line)), lambda line: line.isNotNull())
    joined = docs.drop("removed_words").join(cuts, docs["doc_id"].eqNullSafe(cuts["_id"]) & (F.xxhash64(docs["text"]) == cuts["_hash"]), "left")
    cut = F.col("_words").isNotNull()
    joined = joined.withColumn("_drop", dropped).withColumn("removed_words", F.when(cut, F.col("_words")).otherwise(F.lit(0)).cast("long"))
    return joined.withColumn("text", F.when(cut, F.array_join(kept, "\n")).otherwise(F.col("text"))).drop("_id", "_hash", "_words", "_cuts", "_drop")


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 25 words or more that an earlier one has."""
    return without_repeats(read_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_words")
