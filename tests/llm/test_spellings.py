"""Spelling variants against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from tickertape.llm.spellings import letter_runs, neighbours, spelling_variants, with_slips, word_counts

DOCS = "doc_id long, text string, word string, n string"


def slips(doc_id, text, rarity):
    for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
        word = "".join(c.lower() if c.isascii() else c for c in run)
        h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
        at = h % len(word)
        yield word[:at] + word[at + 1:] if h % rarity == 0 else word


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    rows = {}
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        rows[w] = (form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] is not None else None)
    return rows


def as_dict(df):
    rows = df.select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r["word"]: tuple(r)[1:] for r in rows}


def test_variants_match_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))): rng.choice([1, 2, 5, 5, 25, 125, 700]) for _ in range(300)}
    words |= {"aaaa": 3, "aaaaa": 15, "aaaaaa": 80, "": 2, "a": 1, "×÷": 4, "××": 30}
    table = spark.createDataFrame([(w, n, "x") for w, n in [*words.items(), (None, 7)]], "word string, n long, prefix string")
    assert as_dict(spelling_variants(table)) == expected(words, 5)


def test_slips_and_counts_match_a_loop(spark):
    rng = random.Random(6)
    vocabulary = ["letters", "Äpfel", "grande", "été", "straße", "IRENE", "a", "x×y"]
    texts = [(i, " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "1", "\n"]) for _ in range(200))) for i in range(20)]
    texts += [(50, None), (51, ""), (52, "letters" * 20_000), (53, "one"), (53, "one"), (None, "letters letters"), (54, "1 2 — \U0001f600")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], DOCS)
    counts = Counter(w for i, t in texts for w in slips(i, t, 3))
    found = word_counts(with_slips(letter_runs(docs), 3), 5, 2)
    assert {r["word"]: r["n"] for r in found.collect()} == {w: n for w, n in counts.items() if len(w) >= 5 and n >= 2}


def test_empty_tables(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
    assert neighbours(spark.createDataFrame([("alone", 3)], "word string, n long")).collect() == []
