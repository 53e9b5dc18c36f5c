"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes of 64 bits are cut into four segments, each with a hash table. Two codes at distance d
agree in some segment to within d // 4 bits. So a query looks up its segments at growing
radii, verifies the codes found, and stops as soon as its kth distance is covered.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.llm.tables import read_table, record, stored

SEGMENTS, BITS = 4, 16
#: Codes of the index, and queries, that one task holds at once.
INDEX_BLOCK, QUERY_BLOCK = 65_536, 2_048
#: All changes of r bits in a segment, for each r.
FLIPS = [np.array([sum(1 << b for b in bits) for bits in combinations(range(BITS), r)], np.int64) for r in range(BITS + 1)]


class MultiIndex:
    """Hash tables of the four segments over a block of codes."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.tables = codes, []
        for k in range(SEGMENTS):
            part = self.segment(codes, k)
            order = np.argsort(part, kind="stable")
            self.tables.append((order, np.searchsorted(part[order], np.arange((1 << BITS) + 1))))

    @staticmethod
    def segment(codes: np.ndarray, k: int) -> np.ndarray:
        return ((codes >> np.uint64(k * BITS)) & np.uint64((1 << BITS) - 1)).astype(np.int64)

    def nearest(self, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of all codes as near as the kth nearest one."""
        found, distances = np.empty(0, np.int64), np.empty(0, np.int64)
        parts = [int(self.segment(code, s)) for s in range(SEGMENTS)]
        for radius in range(BITS + 1):
            for s, (order, starts) in enumerate(self.tables):
                slots = parts[s] ^ FLIPS[radius]
                low, n = starts[slots], starts[slots + 1] - starts[slots]
                if total := int(n.sum()):
                    run = np.arange(total) + np.repeat(low - np.cumsum(n) + n, n)
                    found = np.concatenate((found, order[run]))
                # Codes not found by now differ by more than radius bits in segments up to s, and by radius or more in the rest.
                covered = (s + 1) * (radius + 1) + (SEGMENTS - s - 1) * radius - 1
                if len(found) >= k and s == SEGMENTS - 1:
                    found = np.unique(found)
                    distances = np.bitwise_count(self.codes[found] ^ code).astype(np.int64)
                    if len(found) >= k and (kth := np.partition(distances, k - 1)[k - 1]) <= covered:
                        return found[distances <= kth], distances[distances <= kth]
        found = np.arange(len(self.codes))
        return found, np.bitwise_count(self.codes ^ code).astype(np.int64)


def sign_codes(vectors: DataFrame) -> DataFrame:
    """vec_id, code: one bit for each of the first 64 values, set where the value is positive.

    Missing values count as not positive. Rows without a vector or a vec_id have no code.
    """
    @F.pandas_udf(T.LongType())
    def code(embeddings: pd.Series) -> pd.Series:
        bits = np.zeros((len(embeddings), 64), np.uint8)
        for i, e in enumerate(embeddings):
            signs = np.asarray(e, np.float64)[:64] > 0
            bits[i, :len(signs)] = signs
        return pd.Series(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())

    return vectors.filter("embedding IS NOT NULL AND vec_id IS NOT NULL").select("vec_id", code("embedding").alias("code"))


def nearest_codes(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, vec_id, distance, rank: the k nearest other codes of each query, exactly.

    index and queries have vec_id and code. Ties go to the smaller vec_id. A vec_id is never its
    own neighbour. Repeated rows count once. Fewer than k other rows give fewer neighbours.

    Equal codes are one entry of the index and keep their k + 1 smallest ids, which is all that
    a result can hold. Index and queries are dealt in blocks, and each pair of blocks is one
    group, so a common code or a large table never meets in one task.
    """
    place = Window.partitionBy("code").orderBy("vec_id")
    index, queries = (df.select("vec_id", "code").dropDuplicates() for df in (index, queries))
    entries = index.withColumn("place", F.row_number().over(place)).filter(F.col("place") <= k + 1)
    entries = stored(entries.groupBy("code").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "codes")
    asked = stored(queries, "queries")
    n_index, n_queries = (max(1, -(-df.count() // size)) for df, size in ((entries, INDEX_BLOCK), (asked, QUERY_BLOCK)))
    spread = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = entries.select(spread("code", n_index).alias("i"), every(n_queries).alias("q"), "code", "ids")
    right = asked.select(every(n_index).alias("i"), spread("vec_id", n_queries).alias("q"), "code", "vec_id")

    def search(entries: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(entries) and len(asked):
            table, ids = MultiIndex(entries["code"].to_numpy().astype(np.uint64)), entries["ids"].to_numpy()
            for query, code in zip(asked["vec_id"], asked["code"].to_numpy().astype(np.uint64)):
                # One more than k, as the query may find itself.
                places, distances = table.nearest(code, min(k + 1, len(entries)))
                near = sorted((d, v) for p, d in zip(places.tolist(), distances.tolist()) for v in ids[p] if v != query)[:k]
                rows += [(query, v, d) for d, v in near]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "distance"], dtype="int64")

    found = left.groupBy("i", "q").cogroup(right.groupBy("i", "q")).applyInPandas(search, record(query_id=T.LongType(), vec_id=T.LongType(), distance=T.LongType()))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest codes to every fiftieth embedding, among all embeddings."""
    codes = stored(sign_codes(read_table(spark, data_dir, "embeddings")), "sign-codes")
    return nearest_codes(codes, codes.filter("vec_id % 50 = 0"))
