"""SentencePiece encoding and decoding with an Aho-Corasick automaton and one Viterbi pass.

The automaton reports every piece that ends at a position, by following its output links. Each
piece relaxes the best score at its end, so one pass over the text finds the best split.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.llm.tables import read_table, record

SPACE = "▁"
#: Different words whose pieces a task remembers.
REMEMBERED = 100_000
#: Texts encoded before their pieces leave the Python worker, which bounds its memory.
ROWS = 200


class PieceCoder:
    """Encodes by the pieces and scores of a SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        self.byte_ids = [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.pieces = {i: vocabulary.id_to_piece(i) for i in ids
                       if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i))}
        self.content = {i: p.encode() for i, p in self.pieces.items()} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.automaton = ahocorasick.Automaton()
        for i, piece in self.pieces.items():
            self.automaton.add_word(piece, (len(piece), vocabulary.get_score(i), i))
        self.automaton.make_automaton()
        self.letters = {p for p in self.pieces.values() if len(p) == 1}
        self.unknown = min(map(vocabulary.get_score, self.pieces)) - 10
        # No piece goes on after a word, so words can be split one by one.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces.values())
        self.known: dict[str, list[int]] = {}

    def best_split(self, text: str) -> list[int]:
        best: list[float] = [0.0] + [float("-inf")] * len(text)
        back: list[tuple[int, int]] = [(0, -1)] * (len(text) + 1)
        done, all_pieces = 0, self.letters.issuperset(text)

        def pass_unknown(end: int) -> None:
            """Characters that are no piece of their own become bytes."""
            nonlocal done
            for i in range(done, end):
                if text[i] not in self.letters and best[i] + self.unknown > best[i + 1]:
                    best[i + 1], back[i + 1] = best[i] + self.unknown, (1, -1)
            done = max(done, end)

        for last, (size, score, piece) in self.automaton.iter(text):
            if not all_pieces:
                pass_unknown(last)
            score += best[last + 1 - size]
            if score > best[last + 1]:
                best[last + 1], back[last + 1] = score, (size, piece)
        pass_unknown(len(text))
        ids, at = [], len(text)
        while at:
            size, piece = back[at]
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(text[at - 1].encode("utf-8", "surrogatepass"))]
            at -= size
        return ids[::-1]

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        marked = SPACE + text.replace(" ", SPACE)
        ids: list[int] = []
        for word in re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", marked) if self.by_word else [marked]:
            found = self.known.get(word)
            if found is None:
                found = self.best_split(word)
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                if len(word) < 100:
                    self.known[word] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        data = b"".join(map(self.content.__getitem__, ids))
        return data.decode("utf-8", "replace").replace(SPACE, " ")[1:]


@lru_cache(maxsize=1)
def coder_of(model: bytes) -> PieceCoder:
    """The coder of a model, built once in each Python worker and used by all its tasks."""
    return PieceCoder(model)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids, decoded: the best-scoring pieces of every text, and the text they decode to.

    model is the content of a SentencePiece model file. A NULL text has NULL ids, an empty one
    none. A text's own U+2581 characters decode to spaces, as the format can't tell them apart.
    Repeated rows are encoded each. An empty table gives an empty result. Other columns are
    ignored.
    """
    docs = docs.select("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(model)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ids = [None if t is None else np.array(coder.encode(t), np.int32) for t in part["text"].to_pylist()]
                decoded = [None if i is None else coder.decode(i.tolist()) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.mapInArrow(encode, record(doc_id=docs.schema["doc_id"].dataType, ids=T.ArrayType(T.IntegerType()), decoded=T.StringType()))


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The piece ids of all documents, with a checksum of the text they decode to.

    tokenizer_dir holds piece_bpe_32k.model and defaults to the folder TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoded = encode_texts(read_table(spark, data_dir, "documents"), file.read())
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", F.crc32("decoded").alias("decoded_crc32"))
