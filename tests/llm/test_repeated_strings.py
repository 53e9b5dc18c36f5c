"""Removal of repeated strings against a table of all strings. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tickertape.llm import repeated_strings
from tickertape.llm.repeated_strings import without_repeated_strings

DOCS = "doc_id long, text string, id string, spans string"


def expected(texts: list[str | None], length: int) -> list[tuple[bytes | None, int]]:
    data = [t.encode() if t is not None else None for t in texts]
    strings = Counter(d[i:i + length] for d in data if d for i in range(len(d) - length + 1))
    out = []
    for d in data:
        covered = bytearray(len(d or b""))
        for i in range(len(covered) - length + 1):
            if strings[d[i:i + length]] > 1:
                covered[i:i + length] = b"\1" * length
        spans = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        out.append((None if d is None else bytes(b for b, c in zip(d, covered) if not c), spans))
    return out


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [letters(n) for n in (38, 39, 40, 41, 45, 60, 90, 200)]
    texts = []
    for _ in range(60):
        parts = [letters(rng.randint(0, 70)) for _ in range(4)]
        parts[1:1] = [p[rng.randint(0, 9):len(p) - rng.randint(0, 9)] for p in rng.choices(passages, k=2)]
        texts.append("".join(parts))
    near = letters(500)
    texts += [near[:i] + "X" + near[i + 1:] for i in rng.sample(range(500), 25)]
    return texts + [near, near, None, "", "short", "z" * 300, "xy" * 100 + "x", "abc" * 5, letters(3000) + passages[-1]]


@pytest.mark.parametrize("in_memory", [20_000, 3])
def test_removal_matches_a_table_of_all_strings(spark, monkeypatch, in_memory):
    monkeypatch.setattr(repeated_strings, "SORTED", in_memory)
    texts = made_up_texts()
    rows = [(None if i == 70 else i, t, "x", "y") for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in without_repeated_strings(spark.createDataFrame(rows, DOCS), 40).collect()}
    assert len(found) == len(rows)
    for (i, text, *_), (kept, spans) in zip(rows, expected(texts, 40)):
        row = found[i]
        assert (row["text"], row["id"]) == (text, "x")
        assert (None if row["kept"] is None else bytes(row["kept"]), len(row["spans"])) == (kept, spans), i


def test_suffixes_are_tied_as_a_table_says():
    data, length = "".join(t for t in made_up_texts() if t).encode(), 40
    starts = np.arange(len(data) - length + 1)
    tied = repeated_strings.tied_suffixes(np.frombuffer(data + b"\0" * 8, np.uint8), starts, starts * 0, length)
    strings = Counter(data[i:i + length] for i in starts)
    assert tied.tolist() == [strings[data[i:i + length]] > 1 for i in starts]


@pytest.mark.parametrize("slice_", [1 << 22, 700])
def test_equal_strings_have_equal_landmarks(monkeypatch, slice_):
    monkeypatch.setattr(repeated_strings, "SLICE", slice_)
    texts, marks = [t for t in made_up_texts() if t and len(t.encode()) >= 40], {}
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text_hash": [0] * len(texts), "text": texts})
    seen = set()
    for row in (r for b in repeated_strings.stretches(40)(iter([batch])) for r in b.to_pylist()):
        for i in range(row["starts"]):
            at = row["start"] + i
            string = texts[row["id"]].encode()[at:at + 40]
            assert len(string) == 40 and marks.setdefault(string, (row["lead"], row["mark"] - i)) == (row["lead"], row["mark"] - i)
            seen.add((row["id"], at))
    assert len(seen) == sum(len(t.encode()) - 39 for t in texts)


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(str(i) for i in range(300))
    docs = spark.createDataFrame([(1, text, "x", "y"), (1, text, "x", "y"), (1, text[450:], "x", "y"), (2, "é" * 100_000, "x", "y")], DOCS)
    kept = sorted(bytes(r["kept"]) for r in without_repeated_strings(docs).collect())
    assert kept == [b"", b"", b"", b""]
    assert without_repeated_strings(docs.limit(0)).collect() == []
