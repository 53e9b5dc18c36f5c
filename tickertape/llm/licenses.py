"""Licence notices found by their sentences.

A text's sentences are normalised and looked up among the known sentences of licence notices.
The identifiers found, in order, are then matched with rules, each an ordered list of them.
Everything is a column expression over one document, so nothing is shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.llm.tables import read_table

#: Sentences of licence notices, as their licences word them.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-1": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-2": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-3": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
                "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "apache-4": "See the License for the specific language governing permissions and limitations under the License.",
    "mit-short": "Released under the MIT License.",
    "mit-short-2": "Licensed under the MIT License.",
    "mit-1": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files '
             '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
             "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
             "subject to the following conditions:",
    "mit-2": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-1": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
             "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-1": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
              "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-2": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
             "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "gpl-3": "See the GNU General Public License for more details.",
    "bsd-1": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "reserved": "All rights reserved.",
}
#: Ordered sentences that make up a notice. The longest match at a place counts.
RULES = [
    ("Apache-2.0", ["apache-short"]),
    ("Apache-2.0", ["apache-1"]),
    ("Apache-2.0", ["apache-1", "apache-2", "apache-3", "apache-4"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-short-2"]),
    ("MIT", ["mit-1", "mit-2"]),
    ("GPL-3.0", ["gpl3-short"]),
    ("GPL-3.0-or-later", ["gpl-1"]),
    ("GPL-3.0-or-later", ["gpl-1", "gpl-2", "gpl-3"]),
    ("GPL-2.0-or-later", ["gpl2-1"]),
    ("GPL-2.0-or-later", ["gpl2-1", "gpl-2", "gpl-3"]),
    ("BSD", ["bsd-1"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-4.0", ["cc-by-long"]),
    ("all-rights-reserved", ["reserved"]),
]
#: Every rule has a sentence with one of these, so that other texts are passed over.
HINT = r"(?i)licen[sc]e|rights\s+reserved|permission|redistribut"
#: A sentence ends with its mark before white space. Initials and "v. 2" are no concern here.
SENTENCE_END = r"(?:(?<=[.!?:])|(?<=LICENSE-2\.0))\s+"


def normalised(sentence: Column) -> Column:
    """Lower-case words, each after one character: a line feed where it starts a line, else a space."""
    words = F.regexp_replace(F.lower(sentence), r"[^\p{L}0-9\n]+", " ")
    return F.concat(F.lit("\n"), F.btrim(F.regexp_replace(words, r" ?\n[ \n]*", "\n"), F.lit(" \n")))


def parts(sentence: str) -> list[str]:
    """A known sentence as texts are split and normalised; a colon inside it makes two parts."""
    return [re.sub(r"[\W_]+", " ", part.lower()).strip() for part in re.split(SENTENCE_END, sentence)]


#: The parts of all known sentences; a part's identifier is its place, from 1.
KNOWN = list(dict.fromkeys(part for sentence in SENTENCES.values() for part in parts(sentence)))


def license_notices(docs: DataFrame, gap: int = 1) -> DataFrame:
    """One row per notice found: doc_id, license, first_sentence, last_sentence.

    gap is the number of other sentences allowed between two sentences of a notice. Sentence
    numbers start from 0. A sentence may follow lines that don't end with a mark, such as a title
    or a copyright line, and may be wrapped itself; it has to start a line then. A match within a
    longer one is left out; ties are all listed. NULL and empty texts have no notices. Repeated
    rows are searched each. Other columns are ignored.
    """
    sentences = F.when(F.col("text").rlike(HINT), F.split("text", SENTENCE_END)).otherwise(F.array().cast("array<string>"))

    def number(words: Column, plain: Column) -> Column:
        """The longest known part that the words end with and that starts a line; plain has spaces only."""
        ends = lambda part: plain.endswith(part) & (F.substring(words, -len(part) - 1, 1) == "\n")
        return F.coalesce(*[F.when(ends(part), KNOWN.index(part) + 1) for part in sorted(KNOWN, key=len, reverse=True)])

    words = F.transform(F.transform(sentences, normalised), lambda w: F.struct(w.alias("words"), F.translate(w, "\n", " ").alias("plain")))
    found = docs.select("doc_id", F.transform(words, lambda s, i: F.struct(i.alias("at"), number(s["words"], s["plain"]).alias("id"))).alias("all"))
    found = found.select("doc_id", F.filter("all", lambda s: s["id"] > 0).alias("found")).filter(F.size("found") > 0)
    ids, at = F.transform("found", lambda s: s["id"]), F.transform("found", lambda s: s["at"])

    def matched(license_: str, rule: list[str]) -> Column:
        numbers = [KNOWN.index(part) + 1 for name in rule for part in parts(SENTENCES[name])]
        n, wanted = len(numbers), F.array(*map(F.lit, numbers))
        starts = F.filter(F.sequence(F.lit(1), F.size("found")), lambda i: F.slice(ids, i, F.lit(n)) == wanted)
        spans = F.transform(starts, lambda i: F.struct(F.lit(license_).alias("license"), F.element_at(at, i).alias("first"), F.element_at(at, i + n - 1).alias("last")))
        return F.filter(spans, lambda s: s["last"] - s["first"] <= (n - 1) * (gap + 1))

    found = found.withColumn("matches", F.concat(*[matched(*rule) for rule in RULES]))
    inside = lambda m, other: (other["first"] <= m["first"]) & (other["last"] >= m["last"]) & (other["last"] - other["first"] > m["last"] - m["first"])
    longest = F.filter("matches", lambda m: ~F.exists("matches", lambda other: inside(m, other)))
    return found.select("doc_id", F.explode(longest).alias("m")).select("doc_id", "m.license", F.col("m.first").alias("first_sentence"), F.col("m.last").alias("last_sentence"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    return license_notices(read_table(spark, data_dir, "documents"))
