"""Removal of every string of 400 bytes that also starts elsewhere, by sorted suffixes.

Two places hold the same string if their suffixes agree in the first 400 bytes, and such suffixes
are neighbours once all are sorted. Three steps keep the sort small and exact:

* Each string has a landmark, the 32 bytes in it with the smallest hash. Equal strings have equal
  landmarks at equal places, so only suffixes with the same landmark are compared. Successive
  starts mostly share theirs and travel together as one stretch of text.
* Stretches that are equal as a whole are repeated as a whole. One of each kind is sorted.
* The landmarks are the suffixes' leading tokens. Splitters sampled from them deal the stretches out
  by range, and each bucket is sorted by multikey quicksort. A splitter never parts equal
  landmarks, so no repeated string lies across a boundary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.llm.near_duplicates import likely_among, mixed
from tickertape.llm.tables import read_table, record, stored

LANDMARK = 32
#: Bytes of text that a task looks at together, below 2^24.
SLICE = 1 << 22
#: Kinds of stretches with one landmark that are sorted in memory. Those of a more common one are
#: counted string by string.
SORTED = 20_000

STRETCH = record(id=T.LongType(), text_hash=T.LongType(), start=T.IntegerType(), starts=T.IntegerType(), mark=T.IntegerType(),
                 lead=T.LongType(), whole=T.LongType())
CUT = record(lead=T.LongType(), whole=T.LongType(), starts=T.IntegerType(), mark=T.IntegerType(), kinds=T.LongType(), bytes=T.BinaryType())
REPEATED = record(lead=T.LongType(), whole=T.LongType(), first=T.IntegerType(), last=T.IntegerType())
SPAN = record(start=T.IntegerType(), stop=T.IntegerType())


def digest(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


def landmarks(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of length bytes: its landmark's place (the first, if several tie) and hash."""
    h, factor, n = data.astype(np.uint64), 0x9E3779B97F4A7C15, 1
    while n < LANDMARK:
        h = h[:-n] * np.uint64(factor) + h[n:]
        factor, n = factor * factor % 2**64, 2 * n
    h = mixed(h)
    low, width = np.uint64((1 << 24) - 1), length - LANDMARK + 1
    keys = np.full(-(-len(h) // width) * width, np.iinfo(np.uint64).max)
    keys[:len(h)] = (h & ~low) | np.arange(len(h), dtype=np.uint64)
    # The least of width keys: the least to the end of one block, or from the start of the next.
    blocks = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(h) - width + 1
    place = (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & low).astype(np.int64)
    return place, h[place].view(np.int64)


def stretches(length: int):
    """Cuts texts into stretches of starts that share a landmark."""

    def cut(keys: list[tuple[int, int]], texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        data = b"".join(texts)
        ends = np.cumsum([len(t) for t in texts])
        for first in range(0, len(data) - length + 1, SLICE):
            place, lead = landmarks(np.frombuffer(data, np.uint8)[first:first + SLICE + length - 1], length)
            at = np.arange(first, first + len(place))
            doc = np.searchsorted(ends, at, side="right")
            inside = at + length <= ends[doc]
            new = np.ones(len(at) + 1, bool)
            new[1:-1] = (place[1:] != place[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1])
            borders = np.flatnonzero(new)
            a, b = borders[:-1][inside[borders[:-1]]], borders[1:][inside[borders[:-1]]]
            whole = [digest(data[i:j]) for i, j in zip((first + a).tolist(), (first + b + length - 1).tolist())]
            owner = np.array(keys, np.int64).reshape(-1, 2)[doc[a]]
            begin = ends[doc[a]] - np.array([len(t) for t in texts])[doc[a]]
            columns = [owner[:, 0], owner[:, 1], (first + a - begin).astype(np.int32), (b - a).astype(np.int32), (place[a] - a).astype(np.int32), lead[a]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(whole, pa.int64())], names=STRETCH.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, size = [], [], 0
            for one, two, text in zip(batch["id"].to_pylist(), batch["text_hash"].to_pylist(), batch["text"]):
                keys.append((one, two))
                texts.append(text.as_buffer().to_pybytes())
                size += len(texts[-1])
                if size > SLICE:
                    yield from cut(keys, texts)
                    keys, texts, size = [], [], 0
            if texts:
                yield from cut(keys, texts)

    return run


def tied_suffixes(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes share their first length bytes with another one of their group.

    Multikey quicksort over tokens of eight bytes: each token splits the groups that differ in it,
    and suffixes left alone are done. length is a multiple of eight.
    """
    tokens = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    rows = np.argsort(groups, kind="stable")
    groups = groups[rows]
    new = lambda values: np.concatenate(([True], values[1:] != values[:-1]))
    for depth in range(-8, length, 8):
        border = new(groups) if len(groups) else np.empty(0, bool)
        if depth >= 0:
            token = tokens[starts[rows] + depth]
            differ = new(token) & ~border if len(token) else border
            if not differ.any():
                continue
            run = np.cumsum(border) - 1
            split = np.zeros(run[-1] + 1, bool)
            split[run[differ]] = True
            part = np.flatnonzero(split[run])
            order = part[np.lexsort((token[part], run[part]))]
            rows[part], token[part] = rows[order], token[order]
            border |= new(token)
        alone = border & np.append(border[1:], True) if len(border) else border
        groups, rows = np.cumsum(border)[~alone], rows[~alone]
    tied = np.zeros(len(starts), bool)
    tied[rows] = True
    return tied


def sort_bucket(length: int):
    """Sorts the suffixes of a bucket, whose stretches come by landmark, some landmarks at a time."""

    def sort(held: pd.DataFrame) -> pd.DataFrame:
        sizes = held["starts"].to_numpy(np.int64)
        data = np.frombuffer(b"".join(held["bytes"]) + b"\0" * 8, np.uint8)
        begin = np.cumsum(sizes + length - 1) - (sizes + length - 1)
        owner = np.repeat(np.arange(len(held)), sizes)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        lead = np.unique(held["lead"], return_inverse=True)[1]
        tied = tied_suffixes(data, begin[owner] + offset, lead[owner] * length + held["mark"].to_numpy()[owner] - offset, length)
        # Runs of repeated starts within a stretch.
        owner, offset = owner[tied], offset[tied]
        new = np.ones(len(owner) + 1, bool)
        new[1:-1] = (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)
        borders = np.flatnonzero(new)
        first, last = borders[:-1], borders[1:] - 1
        return held[["lead", "whole"]].iloc[owner[first]].assign(first=offset[first], last=offset[last])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(h["starts"].sum() for h in held) > SLICE // 4:
                rows = pd.concat(held)
                open_ = rows["lead"] == rows["lead"].iloc[-1]  # may go on in the next batch
                held = [rows[open_]]
                if not open_.all():
                    yield sort(rows[~open_])
        if held:
            yield sort(pd.concat(held))

    return run


def cut_stretches(length: int):
    @F.pandas_udf(T.ArrayType(CUT))
    def cut(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        def of(text: str, rows) -> list[tuple]:
            data = text.encode("utf-8", "surrogatepass")
            return [(r["lead"], r["whole"], r["starts"], r["mark"], r["kinds"], data[r["start"]:r["start"] + r["starts"] + length - 1]) for r in rows]

        return pd.Series([of(*x) for x in zip(texts, wanted)])

    return cut


def string_digests(length: int):
    return F.pandas_udf(lambda data, starts: pd.Series([[digest(d[i:i + length]) for i in range(n)] for d, n in zip(data, starts)]), T.ArrayType(T.LongType()))


@F.pandas_udf(T.ArrayType(SPAN))
def merged(spans: pd.Series) -> pd.Series:
    """Overlapping and touching spans as one, in order."""
    def of(rows) -> list[tuple[int, int]]:
        out: list[list[int]] = []
        for start, stop in sorted((r["start"], r["stop"]) for r in rows):
            if out and start <= out[-1][1]:
                out[-1][1] = max(out[-1][1], stop)
            else:
                out.append([start, stop])
        return [tuple(s) for s in out]

    return pd.Series([of(x) for x in spans])


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """id, text_hash, spans: the bytes of each text that repeated strings cover, for texts with any.

    id and text_hash are hashes of the row's doc_id and text. A span runs from start to before stop.
    """
    texts = docs.select(F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), "text").filter(F.octet_length("text") >= length)
    found = stored(texts.mapInArrow(stretches(length), STRETCH), "stretches")
    place = F.struct("id", "text_hash", "start", "starts", "mark")
    kinds = stored(found.groupBy("lead", "whole").agg(F.count("*").alias("n"), F.min(place).alias("at")), "kinds")
    leads = kinds.groupBy("lead").agg(F.count("*").alias("kinds")).filter("kinds > 1")

    # One stretch of each kind, where its landmark has several.
    wanted = kinds.join(leads, "lead").select("at.id", "at.text_hash", F.struct("lead", "whole", "at.start", "at.starts", "at.mark", "kinds").alias("w"))
    wanted = stored(wanted.groupBy("id", "text_hash").agg(F.collect_list("w").alias("wanted")), "wanted")
    among = likely_among(texts.withColumnRenamed("id", "doc_id"), wanted.select("id")).withColumnRenamed("doc_id", "id")
    pieces = among.join(wanted, ["id", "text_hash"]).dropDuplicates(["id", "text_hash"])
    pieces = stored(pieces.select(F.explode(cut_stretches(length)("text", "wanted")).alias("c")).select("c.*"), "pieces")
    buckets = pieces.filter(F.col("kinds") <= SORTED).repartitionByRange("lead").sortWithinPartitions("lead")
    in_order = buckets.drop("kinds").mapInPandas(sort_bucket(length), REPEATED)
    strings = pieces.filter(F.col("kinds") > SORTED).select("lead", "whole", F.posexplode(string_digests(length)("bytes", "starts")).alias("first", "string"))
    again = strings.groupBy("lead", "string").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    counted = strings.join(again, ["lead", "string"]).select("lead", "whole", "first", F.col("first").alias("last"))

    copies = kinds.filter("n > 1").select("lead", "whole", F.lit(0).alias("first"), (F.col("at.starts") - 1).alias("last"))
    repeated = in_order.unionByName(counted).unionByName(copies)
    # Stored, so that Spark can split the join at a kind with very many copies.
    repeated = stored(repeated.groupBy("lead", "whole").agg(F.collect_list(F.struct("first", "last")).alias("runs")), "repeated")
    spans = found.select("id", "text_hash", "start", "lead", "whole").join(repeated, ["lead", "whole"]).select(
        "id", "text_hash", F.explode("runs").alias("run"), "start")
    spans = spans.select("id", "text_hash", F.struct((F.col("start") + F.col("run.first")).alias("start"), (F.col("start") + F.col("run.last") + length).alias("stop")).alias("span"))
    return spans.groupBy("id", "text_hash").agg(merged(F.collect_set("span")).alias("spans"))


@F.pandas_udf(T.BinaryType())
def outside(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def of(text: str | None, rows) -> bytes | None:
        if text is None or rows is None:
            return None
        data = text.encode("utf-8", "surrogatepass")
        edges = [0, *(e for r in rows for e in (r["start"], r["stop"])), len(data)]
        return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))

    return pd.Series([of(*x) for x in zip(texts, spans)], dtype=object)


def without_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """docs with the columns spans and kept: the bytes that go, and the bytes that stay, in UTF-8.

    A byte goes if a string of length bytes covers it that also starts at another place, in the
    same text or in another. Matches never cross texts. length is a multiple of eight, 40 at least.

    All copies go, the first one too. Repeated rows are copies of each other. A text shorter than
    length stays as it is; so does an empty one. A NULL text has no spans and NULL bytes. A row
    without a doc_id is a text like any other. Existing columns called spans or kept are replaced.
    """
    spans = repeated_spans(docs.select("doc_id", "text"), length).select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
    joined = docs.drop("spans", "kept").join(spans, (F.xxhash64(docs["doc_id"]) == spans["_id"]) & (F.xxhash64(docs["text"]) == spans["_hash"]), "left")
    cut = outside(F.when(F.col("_spans").isNotNull(), F.col("text")), "_spans")
    return joined.withColumn("spans", F.coalesce("_spans", F.array().cast(T.ArrayType(SPAN)))).withColumn(
        "kept", F.coalesce(cut, F.col("text").cast("binary"))).drop("_id", "_hash", "_spans")


def document_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats in strings of 400 bytes, and the digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return without_repeated_strings(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"))
