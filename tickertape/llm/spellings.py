"""Spelling variants: words one code point apart, found by sorting the rotations of all words.

A word gets an end mark and is rotated, so that each of its code points comes last once. What
stands before that code point is a prefix that skips it. Words of equal length with the same
prefix differ in the skipped code point only; a word whose whole rotation is that prefix lacks it.
All neighbours of a word thus stand side by side in the sorted rotations, and a prefix has at most
as many words as there are letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertape.llm.components import roots
from tickertape.llm.tables import read_table, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A run of Latin letters.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Ends each word; no letter.
END = "$"


def letter_runs(docs: DataFrame) -> DataFrame:
    """doc_id, word: every run of letters in the texts, with A-Z in lower case."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def with_slips(words: DataFrame, rarity: int) -> DataFrame:
    """The words after one in ``rarity`` lost a letter, as a hash of document and word says.

    This plants misspellings whose right forms are known. A NULL doc_id counts as empty.
    """
    h = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "word").cast("binary"))
    at = F.pmod(h, F.length("word")).cast("int")
    cut = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
    return words.withColumn("word", F.when(h % rarity == 0, cut).otherwise(F.col("word")))


def word_counts(words: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """word, n: the words of at least min_length code points that occur at least min_count times."""
    return words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """Each word's rotations: prefix, word, n, whole, first.

    whole  the prefix is the entire rotation; else one code point of the word is skipped
    first  the skipped code point differs from the one before it. Skipping any letter of a double
           one gives the same shorter word, which counts once.
    """
    length = F.length("word")
    at = F.explode(F.sequence(F.lit(0), length)).alias("at")
    after = lambda skipped: F.substring("word", F.col("at") + 1 + skipped, length)
    before = F.substring("word", F.lit(1), F.col("at"))
    turned = lambda skipped: F.concat(after(skipped), F.lit(END), before)
    letter = lambda place: F.substring("word", place, F.lit(1))
    placed = words.select("word", "n", at)
    skipping = placed.filter(F.col("at") < length).select(
        turned(1).alias("prefix"), "word", "n", F.lit(False).alias("whole"),
        ((F.col("at") == 0) | (letter(F.col("at") + 1) != letter(F.col("at")))).alias("first"))
    return skipping.unionByName(placed.select(turned(0).alias("prefix"), "word", "n", F.lit(True).alias("whole"), F.lit(True).alias("first")))


def better(word: str | Column, n: str | Column) -> Column:
    """Sorts the word of greatest n first, equal ones in code-point order."""
    return F.struct((-F.col(n)).alias("by"), F.col(word).alias("word"))


def neighbours(words: DataFrame) -> DataFrame:
    """word, n_near, best: how many words are one code point away, and the most frequent of them.

    A scan over the sorted rotations looks at no pairs. In each prefix it takes the two best words
    that skip a code point (the second is for the best one itself), the best that may also stand
    beside the whole word, and the whole word.
    """
    group = Window.partitionBy("prefix")
    skips, beside = ~F.col("whole"), ~F.col("whole") & F.col("first")
    by = better("word", "n")
    ranked = rotations(words).withColumn("rank", F.row_number().over(group.orderBy("whole", by)))
    seen = ranked.select(
        "word", "whole", "first", "rank",
        F.min(F.when(skips & (F.col("rank") == 1), by)).over(group).alias("best"),
        F.min(F.when(skips & (F.col("rank") == 2), by)).over(group).alias("second"),
        F.min(F.when(beside, by)).over(group).alias("longer"),
        F.min(F.when(F.col("whole"), by)).over(group).alias("shorter"),
        F.count_if(skips).over(group).alias("skipping"),
        F.count_if(beside).over(group).alias("longer_ones"))
    same_length = F.when(F.col("rank") == 1, F.col("second")).otherwise(F.col("best"))
    shorter = F.when(F.col("first"), F.col("shorter"))
    found = seen.select(
        "word",
        F.when(F.col("whole"), F.col("longer_ones")).otherwise(F.col("skipping") - 1 + shorter.isNotNull().cast("long")).alias("near"),
        F.when(F.col("whole"), F.col("longer")).otherwise(F.least(same_length, shorter)).alias("found"))
    return found.filter("near > 0").groupBy("word").agg(F.sum("near").alias("n_near"), F.min("found").alias("best"))


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Each word's usual spelling: word, form, root, n, n_near, form_n.

    words  word and n, its number of occurrences; each word once
    form   the most frequent of the words that differ by one inserted, deleted or replaced code
           point, if it is at least ratio times as frequent; ties go to the first in code-point
           order. Else NULL.
    root   where following the forms ends; the word itself without a form

    n_near counts the words one code point away. A NULL word is left out; an empty word has
    neighbours of one letter. An empty table gives an empty result. Other columns are ignored.
    """
    words = stored(words.filter("word IS NOT NULL").select("word", "n"), "words")
    near = neighbours(words).select(F.col("word").alias("_word"), "n_near", F.col("best.word").alias("form"), (-F.col("best.by")).alias("form_n"))
    usual = F.col("form_n") >= ratio * F.col("n")
    found = stored(words.join(near, F.col("word") == F.col("_word"), "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n")), "forms")
    ends = roots(found.filter("form IS NOT NULL").select(F.col("word").alias("node"), F.col("form").alias("parent")))
    return found.join(ends, F.col("word") == F.col("node"), "left").select(
        "word", "form", F.coalesce("parent", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual spellings of all words in the documents, of which one in 199 is misspelt on purpose."""
    words = with_slips(letter_runs(read_table(spark, data_dir, "documents")), rarity=199)
    return spelling_variants(word_counts(words, min_length=6, min_count=5))
