"""Ranked search by words: the documents with the highest sums of word impacts, exactly.

Every word has a list of the documents that hold it, by falling impact. The lists are dealt out by
document, so that each part finds its own best documents with the Best Position Algorithm: it reads
the lists from the top, looks up every document it meets in all other lists at once, and so also
learns which of their places it has seen. A document not yet met can only stand below the seen top
of every list. Reading ends when even the sum of the impacts there is below the last one kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.llm.tables import read_table, record, stored

#: Bytes of words in lower case; all other ASCII characters become spaces.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())
#: The entry that holds a document's length. No word is empty.
LENGTH = ""
#: List entries that one part of the documents has on average, and items that are searched together.
PART, BLOCK = 500_000, 500
#: Entries that are read from each list at first; doubled each time.
FIRST_READ = 16

TERM = record(id=T.LongType(), row=T.LongType(), n=T.LongType(), term=T.StringType(), tf=T.LongType())
HIT = record(item_id=T.LongType(), row=T.LongType(), doc_id=T.LongType(), score=T.LongType())


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits, where every character beyond ASCII counts as a letter."""
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split() if text else []


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text and term, and one for the text's length."""

    def flush() -> pa.RecordBatch:
        sizes = [len(c) for _, _, _, c in held]
        repeated = [np.repeat(np.array([h[k] for h in held], np.int64), sizes) for k in range(3)]
        terms = pa.array([t for h in held for t in h[3]], pa.binary()).cast(pa.string())
        counts = np.array([n for h in held for n in h[3].values()], np.int64)
        return pa.RecordBatch.from_arrays([*map(pa.array, repeated), terms, pa.array(counts)], names=TERM.names)

    for batch in batches:
        held, size = [], 0
        for key, row, text in zip(batch["id"].to_pylist(), batch["row"].to_pylist(), batch["text"]):
            terms = terms_of(text.as_py())
            if terms:
                held.append((key, row, len(terms), Counter(terms) | Counter({LENGTH.encode(): len(terms)})))
                size += len(held[-1][3])
            if size > 100_000:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()


class ImpactLists:
    """The lists of one part of the documents, by impact and by document."""

    def __init__(self, entries: pd.DataFrame):
        entries = entries.sort_values(["doc_id", "row"])
        self.docs = entries[["doc_id", "row"]].drop_duplicates()
        doc = (entries["row"] != entries["row"].shift()).cumsum().to_numpy() - 1
        self.terms, term = np.unique(entries["term_id"].to_numpy(), return_inverse=True)
        impact = entries["impact"].to_numpy()
        order = np.lexsort((doc, -impact, term))
        self.doc, self.impact = doc[order], impact[order]
        self.start = np.searchsorted(term[order], np.arange(len(self.terms) + 1))
        # By document: where its entries stand in the lists.
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.term = term
        self.first = np.searchsorted(doc, np.arange(len(self.docs) + 1))

    def look_up(self, docs: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Direct access: the documents' scores over the wanted terms, and the places that hold them."""
        sizes = self.first[docs + 1] - self.first[docs]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.first[docs] - ends + sizes, sizes)
        owner = np.repeat(np.arange(len(docs)), sizes)
        used = wanted[self.term[at]]
        places = self.place[at[used]]
        scores = np.zeros(len(docs), np.int64)
        np.add.at(scores, owner[used], self.impact[places])
        return scores, places

    def best(self, term_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k documents of highest score, lowest number first among equals, and their scores."""
        lists = np.flatnonzero(np.isin(self.terms, term_ids))
        wanted = np.zeros(len(self.terms), bool)
        wanted[lists] = True
        seen, met = np.zeros(len(self.doc) + 1, bool), np.zeros(len(self.docs), bool)
        top, end = self.start[lists].copy(), self.start[lists + 1]
        docs, scores, read = np.empty(0, np.int64), np.empty(0, np.int64), FIRST_READ
        while True:
            open_ = top < end
            bound = self.impact[top[open_]].sum()
            if not open_.any() or len(docs) == k and bound < scores[-1]:
                return docs, scores
            new = np.unique(np.concatenate([self.doc[a:min(a + read, b)] for a, b in zip(top[open_], end[open_])]))
            new = new[~met[new]]
            met[new] = True
            found, places = self.look_up(new, wanted)
            seen[places] = True
            for i in np.flatnonzero(open_):
                unseen = np.flatnonzero(~seen[top[i]:end[i]][:4 * read])
                top[i] = top[i] + unseen[0] if len(unseen) else min(top[i] + 4 * read, end[i])
            docs, scores = np.concatenate((docs, new)), np.concatenate((scores, found))
            kept = np.lexsort((docs, -scores))[:k]
            docs, scores, read = docs[kept], scores[kept], 2 * read


def search_part(k: int):
    def search(entries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if entries.empty or items.empty:
            return pd.DataFrame(columns=HIT.names, dtype="int64")
        lists, found = ImpactLists(entries), []
        for item, terms in items.groupby("item_id")["term_id"]:
            docs, scores = lists.best(terms.to_numpy(), k)
            found.append(lists.docs.iloc[docs].assign(item_id=item, score=scores))
        return pd.concat(found)[HIT.names]

    return search


def lexical_search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The k best documents of each item: item_id, rank, doc_id, score.

    docs, items  doc_id and text; item_id and text

    A document scores w * ((10^9 * tf) div (1000 * tf + 20 * m)) for each different term of the
    item, where tf counts the term in the document, w falls with the documents that hold the term,
    and m is 50 plus 50 times the document's length over the mean length. Only scores above 0
    count. Equal scores rank by doc_id.

    NULL texts and texts without terms are no documents and find nothing. Rows without a doc_id or
    item_id are left out. Repeated rows of docs are documents of their own; rows with the same
    item_id are one item. An empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    one_each = F.pandas_udf(lambda texts: pd.Series([[t.decode() for t in dict.fromkeys(terms_of(x))] for x in texts]), T.ArrayType(T.StringType()))
    item_terms = stored(items.filter("item_id IS NOT NULL").select(F.col("item_id").cast("long"), F.explode(one_each("text")).alias("term")).distinct(), "item-terms")
    words = item_terms.select("term").unionByName(spark.range(1).select(F.lit(LENGTH).alias("term"))).distinct()
    words = stored(words.coalesce(1).withColumn("term_id", F.monotonically_increasing_id()), "words")

    texts = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), "text")
    entries = texts.mapInArrow(count_terms, TERM).join(words, "term")
    entries = stored(entries.select(F.col("id").alias("doc_id"), "row", "n", "tf", F.when(F.col("term") != LENGTH, F.col("term_id")).alias("term_id")), "entries")
    n_docs, length, n_entries = entries.agg(F.count_if(F.col("term_id").isNull()), F.sum(F.when(F.col("term_id").isNull(), F.col("tf"))), F.count("*")).first()

    whole = lambda text: F.expr(text).cast("long")
    weights = entries.filter("term_id IS NOT NULL").groupBy("term_id").agg(F.count("*").alias("df"))
    weights = weights.select("term_id", F.floor(1000 * F.ln(F.lit(2.0 * (n_docs or 0) + 2) / (2 * F.col("df") + 1))).alias("w"))
    blocks = F.pmod(F.xxhash64("item_id"), F.lit(item_terms.select("item_id").distinct().count() // BLOCK + 1)).alias("block")
    item_terms = stored(item_terms.join(words, "term").select("item_id", "term_id", blocks), "item-terms")

    weighed = entries.join(weights, "term_id").withColumn("m", whole(f"50 + (50 * n * {n_docs or 0}L) div {length or 1}L"))
    weighed = weighed.withColumn("impact", whole("w * ((1000000000 * tf) div (1000 * tf + 20 * m))")).filter("impact > 0")
    parts = (n_entries or 0) // PART + 1
    dealt = weighed.join(item_terms.select("term_id", F.col("block").alias("items")).distinct(), "term_id").select(
        F.pmod(F.xxhash64("row"), F.lit(parts)).alias("part"), "items", "term_id", "doc_id", "row", "impact")
    asked = item_terms.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("part", F.col("part").cast("long"))
    found = dealt.groupBy("part", "items").cogroup(asked.groupBy("part", "block")).applyInPandas(search_part(k), HIT)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return lexical_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
