"""Packing of tokenised documents into sequences of fixed length, in order.

The documents of a partition form one stream of token ids. Dynamic programming chooses where
to cut it: windows hold at most the sequence length, and the sum of padding and of penalties
for cutting inside a document is least. The best start of a window is the smallest value in a
sliding range of earlier cuts, which a monotone queue yields in constant time.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.llm.tables import read_table, record

LENGTH = 1024
#: Cost of a cut after a sentence and of one inside a sentence, in tokens of padding.
SENTENCE_CUT, INNER_CUT = 2.0, 8.0
#: Inside a sentence, a cut may stand after every so many tokens.
STRIDE = 32
#: Windows after which a stream is settled, so that memory stays bounded.
BLOCK = 256
#: How byte-level BPE splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = record(doc_id=T.LongType(), start=T.LongType(), length=T.LongType(), ids=T.BinaryType(), doc_tokens=T.LongType(),
               sequence_id=T.LongType(), offset=T.LongType())


def special_tokens(content: bytes) -> dict[str, int]:
    """The names and ids of the tokens that a tokenizer's JSON file adds to its vocabulary."""
    return {token["content"]: token["id"] for token in json.loads(content)["added_tokens"]}


def read_ranks(content: bytes, special: dict[str, int]) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from its rank file, lines of a token in base64 and its id, and its special tokens."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    return tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text. Long texts are encoded in parts, split where a word is followed by white space."""
    parts, start = [], 0
    while len(text) - start > 200_000:
        cut = re.compile(r"(?<=\S)(?=\s)").search(text, start + 100_000)
        if not cut:
            break
        parts.append(text[start:cut.start()])
        start = cut.start()
    return np.concatenate([np.asarray(tokenizer.encode(p, allowed_special="all"), np.uint32) for p in [*parts, text[start:]]])


def choose_cuts(places: list[int], costs: list[float], length: int) -> list[int]:
    """Cuts from 0 to the last place that minimise padding plus costs, with windows of at most length.

    places ascend and no two neighbours are further apart than length. With f(i) the least cost
    up to place i, a window from i to j costs length - (place j - place i) + cost j. So the best
    i has the least f(i) + place i among those at most length before j.
    """
    total, back = [0.0], [0]
    queue = deque([(0, 0, 0.0)])  # index, place, f + place; values ascend
    for j, (place, cost) in enumerate(zip(places, costs), 1):
        while queue[0][1] < place - length:
            queue.popleft()
        i, _, value = queue[0]
        value += length + cost - place
        total.append(value)
        back.append(i)
        value += place
        while queue and queue[-1][2] >= value:
            queue.pop()
        queue.append((j, place, value))
    cuts, j = [], len(places)
    while j:
        cuts.append(places[j - 1])
        j = back[j]
    return cuts[::-1]


class Stream:
    """The documents of one partition on their way into sequences."""

    def __init__(self, ends: np.ndarray, length: int, partition: int):
        self.ends, self.length = ends, length
        self.next_id = partition << 33
        self.docs: list[tuple] = []  # doc_id, ids, ids already packed
        self.held = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.docs.append((doc_id, ids, 0))
        self.held += len(ids)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the held tokens may be cut, and at what cost."""
        ids = np.concatenate([d[1][d[2]:] for d in self.docs])
        cost = np.full(len(ids), np.inf)
        cost[STRIDE - 1::STRIDE] = INNER_CUT
        cost[self.ends[ids]] = SENTENCE_CUT
        cost[np.cumsum([len(d[1]) - d[2] for d in self.docs]) - 1] = 0
        at = np.flatnonzero(np.isfinite(cost))
        return at + 1, cost[at]

    def pack(self, last: bool) -> list[tuple]:
        """Pieces of settled windows; the last window stays open unless the stream ends."""
        if not self.held:
            return []
        places, costs = self.places()
        cuts = choose_cuts(places.tolist(), costs.tolist(), self.length)
        if not last:
            cuts = cuts[:-1]
        pieces, at, k = [], 0, 0
        for cut in cuts:
            offset = 0
            while at < cut:
                doc_id, ids, done = self.docs[k]
                n = min(len(ids) - done, cut - at)
                pieces.append((doc_id, done, n, ids[done:done + n].astype("<u4").tobytes(), len(ids), self.next_id, offset))
                self.docs[k] = (doc_id, ids, done + n)
                at, offset, k = at + n, offset + n, k + (done + n == len(ids))
            self.next_id += 1
        self.docs, self.held = self.docs[k:], self.held - at
        return pieces


def pack_documents(docs: DataFrame, ranks: bytes, length: int = LENGTH, special: dict[str, int] | None = None) -> DataFrame:
    """The pieces of documents that fill sequences of at most length tokens.

    ranks is the content of a byte-level BPE rank file, and special has the ids of special tokens,
    which their names in a text get. Every document's ids end with id 0. A
    piece has its document (doc_id, start, length, doc_tokens), its ids as little-endian
    32-bit integers, and its place (sequence_id, offset). Each id lies in one piece.

    Documents keep the order of their partition, and each partition is packed by itself, so
    nothing is shuffled and a lost task repeats the same work. A NULL text is an empty one:
    its only id is 0. Repeated rows are packed each. An empty table gives no pieces. Other columns
    are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = read_ranks(ranks, special or {})
        ends = np.array([bool(re.search(rb"[.!?\n]\s*$", tokenizer.decode_single_token_bytes(i))) for i in range(tokenizer.n_vocab)])
        context = TaskContext.get()
        stream = Stream(ends, length, context.partitionId() if context else 0)
        frame = lambda pieces: pd.DataFrame(pieces, columns=PIECE.names).astype({"doc_id": "Int64"})
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                stream.add(None if pd.isna(doc_id) else int(doc_id), np.append(token_ids(tokenizer, text or ""), np.uint32(0)))
                if stream.held > BLOCK * length:
                    yield frame(stream.pack(last=False))
        yield frame(stream.pack(last=True))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, PIECE)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    return pack_corpus(read_table(spark, data_dir, "documents"))


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of 1024-token sequences with ids_crc32 in place of the ids.

    tokenizer_dir holds byte_bpe_50k.tiktoken and byte_bpe_50k.json, which has the special tokens. It
    defaults to the folder TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    with open(f"{path}.tiktoken", "rb") as ranks, open(f"{path}.json", "rb") as tokenizer:
        pieces = pack_documents(docs, ranks.read(), special=special_tokens(tokenizer.read()))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
