"""Near-duplicate documents: banded MinHash candidates, pruned in batches and verified exactly.

Documents with equal shingle sets form one class, so copies are never compared. Classes
that share a band of their MinHash signatures are candidates. A candidate pair is compared
batch by batch: after each batch the posterior chance that the pair is similar enough is
bounded, and the pair is dropped once that chance is below the stated miss probability.
Survivors are verified on their full shingle sets.

Links are found in two passes, neither of which lists the pairs of a group. The first links
each class to the best of its bands' smallest members. The second compares, in blocks of
bounded size, only those members of a band that are still in different components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.llm.components import components, renamed
from tickertape.llm.tables import read_table, record, stored

BANDS, ROWS, BATCH = 25, 5, 25
HASHES = BANDS * ROWS
#: Members of a band compared at once, at most twice as many in one task's memory.
BLOCK = 400

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_sets(texts: pd.Series, width: int) -> Iterator[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct shingles of width words.

    bytes.lower and bytes.split know only ASCII letters and white space, as wanted here. Words
    are hashed for some texts at a time, which is fast and keeps memory small.
    """
    held: list[list[bytes]] = []
    size = 0
    for text in texts:
        held.append(text.encode("utf-8", "surrogatepass").lower().split() if text else [])
        size += len(held[-1])
        if size > 50_000:
            yield from hashed_sets(held, width)
            held, size = [], 0
    yield from hashed_sets(held, width)


def hashed_sets(texts: list[list[bytes]], width: int) -> Iterator[np.ndarray]:
    flat = [w for words in texts for w in words]
    hashed = pd.util.hash_array(np.array(flat, dtype=object)) if flat else np.empty(0, np.uint64)
    end = 0
    for words in texts:
        start, end = end, end + len(words)
        h = hashed[start:end]
        n = min(width, len(h))
        joined = np.full(max(len(h) - n + 1, 0) if n else 0, n, np.uint64)
        for k in range(n):
            joined = mixed(joined + h[k:len(h) - n + 1 + k] * _PLACES[k])
        yield np.unique(joined)


def signature(hashes: np.ndarray) -> np.ndarray:
    lowest = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 1024):
        part = hashes[start:start + 1024]
        products = part[None, :] * _FACTORS[:, None]
        lowest = np.minimum(lowest, (products ^ (products >> np.uint64(29))).min(axis=1))
    return mixed(lowest)


def sketcher(width: int):
    """Set size, a 128-bit fingerprint of the set, one byte of each MinHash value, and band keys."""
    kind = record(n_shingles=T.LongType(), set_a=T.LongType(), set_b=T.LongType(), sketch=T.BinaryType(), bands=T.ArrayType(T.LongType()))

    @F.pandas_udf(kind)
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for s in shingle_sets(texts, width):
            if not len(s):
                rows.append((0, 0, 0, b"", []))
                continue
            least = signature(s)
            keys = np.arange(BANDS, dtype=np.uint64)
            for row in least.reshape(BANDS, ROWS).T:
                keys = mixed(keys * _PLACES[0] + row)
            prints = [int(mixed(s * p).sum(dtype=np.uint64).astype(np.int64)) for p in _PLACES[:2]]
            rows.append((len(s), *prints, least.astype(np.uint8).tobytes(), keys.astype(np.int64)))
        return pd.DataFrame(rows, columns=kind.names)

    return sketch


@cache
def needed_matches(similarity: float, miss: float) -> tuple[int, ...]:
    """For each batch end: the fewest equal values with which a pair stays a candidate.

    With a uniform prior, the chance that the share of equal values is at least p, after m of n
    were equal, is that of at most m successes in n + 1 trials of chance p.
    """
    p = similarity + (1 - similarity) / 256  # unequal values share their low byte once in 256
    needed = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m)
        needed.append(m)
    return tuple(needed)


def matches(a: np.ndarray, b: np.ndarray, similarity: float, miss: float) -> np.ndarray:
    """Equal values of each pair of sketches, or -1 from the batch on that rules the pair out."""
    total, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    for k, least in enumerate(needed_matches(similarity, miss)):
        part = slice(k * BATCH, (k + 1) * BATCH)
        total[open_] += (a[open_, part] == b[open_, part]).sum(axis=1)
        out = total[open_] < least
        total[open_[out]] = -1
        open_ = open_[~out]
    return total


def as_rows(sketches: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, HASHES)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, for sorted sets without repeats."""
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    both = np.sort(np.concatenate((a, b)), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def link_block(percent: int, miss: float):
    """Links between different components among the members of one block pair, a spanning forest of them."""

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        parent = {c: c for c in rows["component"]}

        def root(c):
            while parent[c] != c:
                parent[c] = c = parent[parent[c]]
            return c

        rows = rows.reset_index(drop=True)
        sketches, links = as_rows(rows["sketch"]), []
        bands, band = np.stack(rows["bands"].to_numpy()), rows["band"].iloc[0]
        both = rows["block"].iloc[0] != rows["other"].iloc[0]
        left = np.flatnonzero(rows["side"] == 0)
        right = np.flatnonzero(rows["side"] == 1) if both else left
        ids, comps, sets = rows["id"].to_numpy(), rows["component"].to_numpy(), rows["shingles"].to_numpy()
        for i in left:
            others = right if both else right[right > i]
            others = others[comps[others] != comps[i]]
            # A pair that shares several bands is compared in the one with the smallest key.
            first = np.where(bands[others] == bands[i], bands[others], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
            others = others[first == band]
            score = matches(np.broadcast_to(sketches[i], (len(others), HASHES)), sketches[others], percent / 100, miss)
            for j in others[np.argsort(-score, kind="stable")][:int((score >= 0).sum())]:
                a, b = root(comps[i]), root(comps[j])
                if a != b and similar(sets[i], sets[j], percent):
                    parent[max(a, b)] = min(a, b)
                    links.append((ids[i], ids[j]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return find


def likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """docs without most of the rows whose doc_id is not among ids.

    The ids set bits in a bitmap of 2 MB at most, which every task gets. So texts that nobody
    compares are left out before the shuffle instead of after it.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(1 << 24))
    part, bit = (lambda c: F.shiftright(place(c), 15)), (lambda c: F.pmod(place(c), F.lit(1 << 15)))
    maps = ids.groupBy(part("id").alias("part")).agg(F.bitmap_construct_agg(bit("id")).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit("doc_id"), 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, F.pmod(bit("doc_id"), F.lit(8)).cast("int")) == 1
    return docs.join(F.broadcast(maps), part("doc_id") == F.col("part")).filter(found).drop("part", "bits")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, miss: float = 1e-5) -> DataFrame:
    """Each document's component of near duplicates: doc_id, n_shingles, component_id, kept.

    width    words in a shingle; a shorter text is one shingle
    percent  least Jaccard similarity of linked documents, in percent
    miss     chance at which a similar pair is given up after a batch of comparisons

    component_id is the smallest doc_id reachable over links; the document that carries it is
    kept. A similar pair shares no band with a chance below 0.0001 at 80 percent. Texts that
    are NULL or have no words are linked with nothing and kept. A row without a doc_id is linked
    with nothing, has no component and is kept. Repeated rows are copies that share a doc_id, so
    all of them are kept. An empty table gives an empty result. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketched = stored(docs.select("doc_id", sketcher(width)("text").alias("s")).select("doc_id", "s.*"), "sketches")
    linkable = sketched.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(linkable.groupBy(*same).agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands")), "classes")

    # Band buckets with several members. Buckets with equal members are compared once.
    banded = classes.select("id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("first"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("sum"))
    buckets = buckets.filter("n > 1").groupBy("n", "first", "sum").agg(F.min("band").alias("band"))
    members = stored(banded.join(buckets.select("band", "first", "n"), "band"), "band-members")
    shared = stored(members.select("id").distinct(), "compared")
    to_sets = F.pandas_udf(lambda texts: pd.Series([s.astype(np.int64) for s in shingle_sets(texts, width)]), T.ArrayType(T.LongType()))
    sets = stored(likely_among(docs, shared).join(shared, F.col("doc_id") == F.col("id"), "left_semi").dropDuplicates(["doc_id"])
                  .select(F.col("doc_id").alias("id"), to_sets("text").alias("shingles")), "shingles")

    # First pass: each class against the smallest member of its buckets that agrees best.
    def beside(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        b = table.select(F.col("id").alias("b"), F.col(column).alias(f"{column}_b"))
        return pairs.join(table.select(F.col("id").alias("a"), column), "a").join(b, "b")

    agreement = F.pandas_udf(lambda a, b: pd.Series(matches(as_rows(a), as_rows(b), percent / 100, miss)), T.LongType())
    pairs = members.filter("id > first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    scored = beside(pairs, classes, "sketch").select("a", "b", agreement("sketch", "sketch_b").alias("equal")).filter("equal >= 0")
    best = scored.groupBy("a").agg(F.max_by("b", F.struct("equal", -F.col("b"))).alias("b"))
    verified = F.pandas_udf(lambda a, b: pd.Series([similar(x, y, percent) for x, y in zip(a, b)], dtype=bool), T.BooleanType())
    links = stored(beside(best, sets, "shingles").filter(verified("shingles", "shingles_b")).select("a", "b"), "links")
    found = components(links)

    # Second pass: members of a bucket that are still apart. The bucket's largest component
    # need not be compared within itself.
    members = members.select("band", "id", F.col("id").alias("component"))
    members = stored(renamed(members, "component", found), "members")
    sizes = members.groupBy("band", "component").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("band").agg(F.max_by("component", "n").alias("main"), F.max("n").alias("n_main"), F.sum("n").alias("n"), F.count("*").alias("parts"))
    # Stored, so that Spark can split the join at a band with very many members.
    sizes = stored(sizes.filter("parts > 1"), "mixed-bands")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    apart = members.join(sizes, "band").withColumn("is_main", F.col("component") == F.col("main"))
    n_rest, n_main = blocks(F.col("n") - F.col("n_main")), blocks(F.col("n_main"))
    block = F.when(F.col("is_main"), n_rest + F.pmod(F.xxhash64("id"), n_main)).otherwise(F.pmod(F.xxhash64("id"), n_rest)).cast("int")
    last = F.when(F.col("is_main"), n_rest - 1).otherwise(n_rest + n_main - 1)
    apart = apart.withColumn("mine", block).withColumn("partner", F.explode(F.sequence(F.lit(0), last)))
    apart = apart.select("band", "id", "component", F.least("mine", "partner").alias("block"), F.greatest("mine", "partner").alias("other"),
                         (F.col("mine") > F.col("partner")).cast("int").alias("side"))
    apart = apart.join(sets, "id").join(classes.select("id", "sketch", "bands"), "id")
    more = apart.groupBy("band", "block", "other").applyInPandas(link_block(percent, miss), record(a=T.LongType(), b=T.LongType()))
    joined = components(links.unionByName(more))

    classes = renamed(classes.select(*same, F.col("id").alias("component_id")), "component_id", joined)
    result = sketched.select("doc_id", *same).join(classes, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose sets of four-word shingles are at least 80 percent alike."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=4)
