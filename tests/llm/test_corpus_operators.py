"""Corpus operators on small built rows: brute-force comparisons, round trips and odd rows.

All texts, names, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import itertools
import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from conftest import data_dir
from tickertape.llm import (code_search, licenses, line_chunks, near_duplicates, outliers, packing, pieces,
                            surrogates, toxicity)
from tickertape.llm.components import components
from tickertape.llm.tables import read_table
from tickertape.llm.tool_calls import link_tool_calls

DOCS = "doc_id long, text string, lang string, source string, kept string, component_id string"
WORDS = [a + b for a in ("ba", "do", "ke", "lu", "mi", "ra", "so", "ti") for b in ("n", "r", "st", "lo", "ve", "ma")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", "x", "y") for i, t in texts], DOCS)


def odd_texts():
    """NULL and empty texts, one long word, white space only, a repeated row and a missing id."""
    return [(1, None), (2, ""), (3, "x" * 300_000), (4, " \n\t "), (5, "one two"), (5, "one two"), (None, "one two"), (6, "ONE two\n\n")]


def tokens(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


OPERATORS = {
    "outliers": outliers.robust_outliers,
    "near duplicates": near_duplicates.near_duplicates,
    "line dedup": line_chunks.without_repeats,
    "surrogates": lambda d: surrogates.replace_personal_data(d, "key"),
    "licences": licenses.license_notices,
    "pieces": lambda d: pieces.encode_texts(d, read(tokens("piece_bpe_32k.model"))),
    "packing": lambda d: packing.pack_documents(d, read(tokens("byte_bpe_50k.tiktoken"))),
    "toxicity": lambda d: toxicity.toxicity(d, d.selectExpr("doc_id", "cast(null as int) AS toxic")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, name):
    odd = docs(spark, odd_texts())
    rows = OPERATORS[name](odd).collect()
    if name == "licences":
        assert rows == []
    elif name != "packing":
        assert sorted((r["doc_id"] or 0) for r in rows) == sorted((i or 0) for i, _ in odd_texts())
    assert OPERATORS[name](odd.limit(0)).collect() == []


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(6):
        base = prose(rng, 60).split()
        for edits in (0, 0, 1, 1, 2, 3, 3, 5):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(60)] = rng.choice(WORDS).upper()
            texts.append(" ".join(words))
    rng.shuffle(texts)
    texts += ["one two three", "One two\tthree", None, ""]

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set())

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    found = near_duplicates.near_duplicates(docs(spark, enumerate(texts)), width=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, label))}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_members_of_a_block_are_linked_only_where_similar():
    """Two components that a band holds together are joined by an exact link, others are not."""
    rng = random.Random(5)
    base = prose(rng, 80)
    texts = [base, base + " end", prose(rng, 80)]
    import pandas as pd
    sets = list(near_duplicates.shingle_sets(pd.Series(texts), 4))
    rows = pd.DataFrame({"id": [1, 2, 3], "component": [1, 2, 3], "band": 7, "block": 0, "other": 0, "side": 0,
                         "sketch": [near_duplicates.signature(s).astype(np.uint8).tobytes() for s in sets],
                         "bands": [np.full(near_duplicates.BANDS, 7)] * 3, "shingles": sets})
    assert near_duplicates.link_block(80, 1e-5)(rows).to_numpy().tolist() == [[1, 2]]


def test_texts_that_nobody_compares_are_mostly_left_out(spark):
    table = docs(spark, [(i, "text") for i in range(-500, 20_000)] + [(None, "text")])
    left = {r["doc_id"] for r in near_duplicates.likely_among(table, spark.range(-500, 20_000, 50)).collect()}
    assert left >= set(range(-500, 20_000, 50)) and len(left) < 420


def test_components_of_long_and_branched_chains(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(5, 90), (90, 7), (7, 8)]
    random.Random(1).shuffle(edges)
    found = {r["node"]: r["parent"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(11, 41)} | {7: 5, 8: 5, 90: 5}


def test_outliers_reject_junk_and_keep_prose(spark):
    rng = random.Random(2)
    clean = [(i, ".\n".join(prose(rng, 12).capitalize() for _ in range(12))) for i in range(300)]
    junk = [(1000 + i, " ".join(w + "###" for w in prose(rng, 100).split())) for i in range(30)]
    rows = {r["doc_id"]: r for r in outliers.robust_outliers(docs(spark, clean + junk + [(2000, "word " * 80), (2001, "short")])).collect()}
    assert sum(not rows[i]["kept"] for i, _ in clean) == 0
    assert not any(rows[i]["kept"] for i, _ in junk)
    assert rows[2000]["base_failed"] and rows[2000]["n_repeat_words"] == 80 and rows[2001]["base_failed"]


def test_repeated_words_match_a_direct_count():
    rng = random.Random(3)
    for _ in range(200):
        words = [rng.choice("abc") for _ in range(rng.randrange(12))]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert outliers.repeated_words(words) == len(covered)


def test_repeated_passages_go_and_headings_stay(spark):
    rng = random.Random(6)
    passage = "\n".join(prose(rng, 15) for _ in range(6))
    own = {i: [prose(rng, 20) for _ in range(4)] for i in range(3)}
    texts = {i: "Heading\n" + "\n".join(own[i][:2]) + "\n" + passage + "\n" + "\n".join(own[i][2:]) for i in own}
    found = {r["doc_id"]: r for r in line_chunks.without_repeats(docs(spark, texts.items())).collect()}
    assert found[0]["text"] == texts[0]
    for i in (1, 2):
        assert found[i]["removed_words"] >= 50
        assert found[i]["text"].startswith("Heading\n") and all(line in found[i]["text"] for line in own[i])


def test_a_very_common_passage_stays_only_in_its_first_document(spark):
    rng = random.Random(12)
    passage, n = prose(rng, 60), line_chunks.COMMON + 200
    texts = [(i, f"{prose(rng, 12)}\n{passage}\n{prose(rng, 12)}") for i in range(n)]
    rows = line_chunks.without_repeats(docs(spark, texts)).collect()
    assert len(rows) == n
    for row in rows:
        own = texts[row.doc_id][1].split("\n")
        assert row.text.split("\n") == (own if row.doc_id == 0 else [own[0], own[2]])


def test_surrogates_are_distinct_consistent_and_keep_the_format(spark):
    texts = [(1, "Write to Jo.5@mail.example.com or +1 (017) 555-7713. Mr. John Smith met Mrs. Mary Jones."),
             (2, "JO.5@MAIL.EXAMPLE.COM again, Mr. Smith; card 4952 9359 0025 3052."), (3, "4952935900253052"),
             (4, "Version 2.0 of 12 pages."), (5, "10.1.2.3 and 10.1.2.4")]
    new = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(docs(spark, texts), "key").collect()}
    assert new[4] == texts[3][1]
    mail = new[1].split()[2]
    assert mail != "Jo.5@mail.example.com" and new[2].split()[0] == mail.upper() + ","[:0] or new[2].startswith(mail.upper())
    assert new[2].split("card ")[1].replace(" ", "").rstrip(".") == new[3] != "4952935900253052"
    man, woman = new[1].split("Mr. ")[1].split()[0], new[1].split("Mrs. ")[1].split()[0]
    assert man in surrogates.GIVEN["latin_m"] or "-" in man
    assert woman in surrogates.GIVEN["latin_f"] or "-" in woman
    assert new[1].split("Mr. ")[1].split()[1] == new[2].split("Mr. ")[1].split(";")[0] != "Smith"
    assert len(set(new[5].split(" and ")) | {"10.1.2.3", "10.1.2.4"}) == 4


def test_clashing_surrogates_get_another_attempt(spark):
    """All ten given names occur, so each first choice names another found person."""
    names = surrogates.GIVEN["latin_m"]
    new = surrogates.replace_personal_data(docs(spark, enumerate(f"Mr. {n}" for n in names)), "key").collect()
    given = [r["text"].removeprefix("Mr. ") for r in new]
    assert len(set(given)) == len(names) and not set(given) & set(names)


def test_account_numbers_of_any_length_are_replaced_whole(spark):
    """German, British, French, Norwegian and Belgian lengths; the numbers are published examples, not accounts."""
    numbers = ["DE89370400440532013000", "GB82WEST12345698765432", "FR1420041010050500013M02606", "NO9386011117947", "BE68539007547034"]
    spaced = [" ".join(n[i:i + 4] for i in range(0, len(n), 4)) for n in numbers]
    table = docs(spark, enumerate(f"Pay {n} 12 euros" if n.startswith("BE") else f"Pay {n}, please" for n in numbers + spaced))
    new = {r["doc_id"]: (r["text"], r["n_replaced"]) for r in surrogates.replace_personal_data(table, "key").collect()}
    for i, number in enumerate(numbers):
        end = " 12 euros" if number.startswith("BE") else ", please"
        (plain, n), (wide, m) = new[i], new[i + len(numbers)]
        assert n == m == 1 and plain.endswith(end) and plain == wide.removesuffix(end).replace(" ", "").replace("Pay", "Pay ") + end
        assert number[4:] not in plain and len(plain) == len(f"Pay {number}{end}")


def test_short_entities_never_run_out_of_surrogates(spark):
    """More one-letter addresses than letters and domains, and every name of two plain letters."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    mails = [f"{a}@company{i}.example" for i in range(5) for a in letters]
    names = [a.upper() + b for a in letters for b in letters]
    table = docs(spark, enumerate([*mails, *(f"Mr. {n}" for n in names)]))
    new = {r["text"].removeprefix("Mr. ") for r in surrogates.replace_personal_data(table, "key").collect()}
    assert len(new) == len(mails) + len(names) and not new & {*mails, *names}


def test_licence_rules_follow_the_order_of_sentences(spark):
    s = licenses.SENTENCES
    full = " ".join(s[f"apache-{i}"] for i in range(1, 5)).replace(" of ", "\n of ", 1)
    texts = [(1, f"Prose.\n{full}\nMore."), (2, f"{s['mit-2']} {s['mit-1']}"), (3, f"title\n{s['mit-short']}"), (4, "A fishing license.")]
    found = {(r["doc_id"], r["license"], r["last_sentence"] - r["first_sentence"]) for r in licenses.license_notices(docs(spark, texts)).collect()}
    assert found == {(1, "Apache-2.0", 3), (3, "MIT", 0)}


def test_every_rule_finds_the_full_text_of_its_notice(spark):
    texts = [(i, "Prose.\n" + "\n".join(licenses.SENTENCES[s] for s in rule)) for i, (_, rule) in enumerate(licenses.RULES)]
    found = [(r["doc_id"], r["license"]) for r in licenses.license_notices(docs(spark, texts)).collect()]
    assert sorted(found) == [(i, license_) for i, (license_, _) in enumerate(licenses.RULES)]


def test_wrapped_notices_are_found_below_a_copyright_line(spark):
    import textwrap

    def header(name: str, n: int, mark: str) -> str:
        lines = ["Some title", "", "Copyright 2020 Jo Doe", "", *textwrap.wrap(" ".join(licenses.SENTENCES[f"{name}-{i}"] for i in range(1, n + 1)), 60)]
        return "\n".join(mark + line for line in lines)

    texts = [(1, header("apache", 4, "# ")), (2, header("mit", 2, "")), (3, header("gpl", 3, " * ")), (4, header("apache", 1, "")),
             (5, "This is not\na work that is licensed under the MIT License.")]
    found = {(r["doc_id"], r["license"]) for r in licenses.license_notices(docs(spark, texts)).collect()}
    assert found == {(1, "Apache-2.0"), (2, "MIT"), (3, "GPL-3.0-or-later"), (4, "Apache-2.0")}


def test_every_rule_has_a_sentence_with_a_hint():
    import re
    assert all(any(re.search(licenses.HINT, licenses.SENTENCES[s]) for s in rule) for _, rule in licenses.RULES)


def test_packed_pieces_hold_every_id_once(spark):
    rng = random.Random(8)
    texts = [(i, ". ".join(prose(rng, 9) for _ in range(rng.randrange(60)))) for i in range(40)] + [(97, "<|endoftext|><|endoftext|>\n\n <|endoftext|"), (98, "a  <|endoftext|> b"), (99, None)]
    special = packing.special_tokens(read(tokens("byte_bpe_50k.json")))
    rows = packing.pack_documents(docs(spark, texts).coalesce(1), read(tokens("byte_bpe_50k.tiktoken")), special=special).toPandas()
    tokenizer = Tokenizer.from_file(tokens("byte_bpe_50k.json"))
    for doc_id, text in texts:
        mine = rows[rows.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(mine.ids), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    lengths = rows.groupby("sequence_id").length.sum()
    assert lengths.max() <= 1024 and len(lengths) == -(-lengths.sum() // 1024)


def test_cuts_cost_no_more_than_any_others():
    rng = random.Random(9)
    for _ in range(100):
        places = sorted(rng.sample(range(1, 30), 8))
        costs = [float(rng.randrange(4)) for _ in places]
        length = max(np.diff([0, *places])) + rng.randrange(6)
        price = lambda cuts: sum(length - (b - a) + costs[places.index(b)] for a, b in zip([0, *cuts], cuts))
        ways = [[*c, places[-1]] for n in range(8) for c in itertools.combinations(places[:-1], n)]
        best = min(price(w) for w in ways if max(np.diff([0, *w])) <= length)
        assert price(packing.choose_cuts(places, costs, length)) == best


def test_code_search_matches_brute_force(spark):
    rng = np.random.default_rng(10)
    codes = rng.integers(0, 2**63, 400, dtype=np.int64)
    codes[100:200] = codes[7]
    codes[200:260] = codes[8] ^ (1 << rng.integers(0, 62, 60))
    table = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)], "vec_id long, code long")
    found = code_search.nearest_codes(table, table.filter("vec_id % 50 = 7 OR vec_id = 8"), k=5).orderBy("query_id", "rank").collect()
    for q in {r["query_id"] for r in found}:
        want = sorted((int(codes[i] ^ codes[q]).bit_count(), i) for i in range(400) if i != q)[:5]
        assert [(r["distance"], r["vec_id"]) for r in found if r["query_id"] == q] == want


def test_piece_splits_have_the_best_score_and_decode(spark):
    coder = pieces.PieceCoder(read(tokens("piece_bpe_32k.model")))
    score = {p: s for s, p in ((v[1], coder.pieces[v[2]]) for v in coder.automaton.values())}

    def best(text):
        found = [0.0]
        for end in range(1, len(text) + 1):
            found.append(max([found[a] + score[text[a:end]] for a in range(end) if text[a:end] in score]
                             + ([found[-1] + coder.unknown] if text[end - 1] not in coder.letters else [])))
        return found[-1]

    for word in ["▁international", "▁▁▁indented", "▁naïve-ß", "▁x\ny", "▁\U0001F9E0brain", "▁aaaaaaaa"]:
        got = sum(score[coder.pieces[i]] for i in coder.best_split(word) if i in coder.pieces)
        unknown = sum(c not in coder.letters for c in word)
        assert got + unknown * coder.unknown == pytest.approx(best(word))
    for text in ["", " ", "  two  spaces ", "line\nbreak\tÄ 漢字 \U0001F9E0"]:
        assert coder.decode(coder.encode(text)) == text


def test_toxic_words_inside_unspaced_clauses_are_found():
    lexicon = {"笨蛋": 9.0, "คนโง": 9.0, "idiot": 9.0}
    for text, place in (("我今天觉得你是一个笨蛋而已", 9), ("วันนี้เขาเป็นคนโง่มาก", 13), ("You 是 an idiot", 3)):
        assert [(s, e) for s, e, _ in toxicity.passages(text, lexicon, 1.0)] == [(place, place)]
    assert toxicity.words_of("Ein Café, 3 naïve_x") == ["ein", "café", "naïve", "x"]


def test_toxicity_on_held_out_labels(spark):
    rows = toxicity.document_toxicity(spark, data_dir("sf0.1")).toPandas()
    labels = read_table(spark, data_dir("sf0.1"), "labels").toPandas()
    held = rows[rows.held_out].merge(labels, on="doc_id")
    assert rows.score.between(0, 1).all() and (held.predicted == held.toxic).mean() > 0.96
    assert held.predicted[held.toxic == 1].mean() > 0.8


def test_tool_calls_are_linked_ordered_and_checked(spark):
    schemas = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}}}
    calls = [(1, 0, "c", "add", '{"b": 2.0, "a": 1}', "b"), (1, 1, "b", "add", '{"a": "x"}', "a"), (1, 2, "a", "add", "{", None),
             (1, 3, "x", "none", "{}", "y"), (1, 4, "y", "add", '{"a":1}', "x"), (None, 5, "z", "add", "{}", None)]
    results = [(1, 9, "c", "second"), (1, 8, "c", "first"), (1, 8, "lost", "no call")]
    found = {r["call_id"]: r for r in link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), schemas).collect()}
    assert {k: r["depth"] for k, r in found.items()} == {"a": 0, "b": 1, "c": 2, "x": None, "y": None}
    assert found["c"]["message"] == '{"arguments":{"a":1,"b":2},"id":"c","name":"add","result":"first"}' and found["c"]["errors"] == []
    assert found["b"]["errors"] == ["$.a: not of type integer"] and found["a"]["errors"] == ["$: not JSON"]
    assert found["x"]["errors"] == ["unknown tool", "circular"] and json.loads(found["a"]["message"])["arguments"] is None
