"""Byte-level BPE encoding and decoding of whole texts.

A text is split into pre-tokens by the tokenizer's pattern and each pre-token
is encoded on its own, in two tiers:

1. a minimal perfect hash over the vocabulary's byte strings answers whether
   the whole pre-token is one token;
2. otherwise its bytes form a linked list, and a heap of neighbouring pairs
   merges the pair of the lowest rank until none is left.

Every task keeps a bounded memo of encoded pre-tokens, since words repeat.
Rows are encoded where they are read: nothing is shuffled, and the only data
sent to the executors is the vocabulary.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.tables import limit_batches, read_columns

# Split pattern of the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Rank file used when no other is named; it lies in the folder TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokens a task remembers before it starts its memo anew.
MEMO_SIZE = 600_000

# Longer pre-tokens are encoded each time instead of being remembered.
MEMO_MAX_CHARS = 64

ENCODED = T.StructType(
    [
        T.StructField("token_ids", T.BinaryType()),
        T.StructField("n_tokens", T.LongType()),
    ]
)


def load_ranks(path: str) -> list[bytes]:
    """Byte strings of a rank file, in rank order (ranks run from 0 without gaps)."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = {int(rank): base64.b64decode(text) for text, rank in pairs}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"ranks of {path} are not 0 to {len(tokens) - 1}")
    return [tokens[i] for i in range(len(tokens))]


class PerfectHash:
    """Minimal perfect hash from n distinct byte strings to 0..n-1.

    Keys fall into small buckets; each bucket, largest first, tries
    displacements until its keys hit free slots only, and buckets of one key
    take the slots left over. A lookup is one hash, one displacement and one
    comparison with the slot's key.
    """

    def __init__(self, keys: list[bytes]):
        n = len(keys)
        self.n_buckets = max(1, n // 4)
        hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], dtype=np.uint64)
        buckets = (hashes % np.uint64(self.n_buckets)).astype(np.int64)
        self.shift = [0] * self.n_buckets
        self.slot_of: list[int] = [-1] * n
        order = np.argsort(buckets, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(buckets[order]) != 0])
        groups = np.split(order, starts[1:]) if n else []
        taken = bytearray(n)
        free = 0
        for group in sorted(groups, key=len, reverse=True):
            own = [int(hashes[k]) for k in group]
            if len(own) == 1:  # a bucket of one key names its slot
                while taken[free]:
                    free += 1
                step, slots = -1 - free, [free]
            else:
                step, slots = 0, own
                while step == 0 or len(set(slots)) < len(slots) or any(taken[s] for s in slots):
                    step += 1
                    slots = [self._slot(h, step, n) for h in own]
            self.shift[int(buckets[group[0]])] = step
            for key, slot in zip(group, slots, strict=True):
                taken[slot] = 1
                self.slot_of[slot] = int(key)
        self.keys = keys

    @staticmethod
    def _slot(h: int, step: int, n: int) -> int:
        return -1 - step if step < 0 else (((h ^ step) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF) >> 20) % n

    def get(self, key: bytes) -> int:
        """Index of ``key``, or -1 if it is not one of the keys."""
        if not self.keys:
            return -1
        h = xxhash.xxh3_64_intdigest(key)
        found = self.slot_of[self._slot(h, self.shift[h % self.n_buckets], len(self.keys))]
        return found if self.keys[found] == key else -1


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of ``piece``: merge the neighbouring pair of lowest rank, leftmost first, while one exists.

    ``end[i]`` is where the part that starts at byte i stops (0 once it has
    been merged away), ``before[i]`` where the part to its left starts.
    """
    n = len(piece)
    end = list(range(1, n + 1))
    before = list(range(-1, n))
    rank_of = ranks.get
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, left, stop = heapq.heappop(heap)
        middle = end[left]
        if not middle or middle >= stop or end[middle] != stop:
            continue  # one of the two parts has changed since
        end[left], end[middle], before[stop] = stop, 0, left
        if stop < n and (rank := rank_of(piece[left : end[stop]])) is not None:
            heapq.heappush(heap, (rank, left, end[stop]))
        if left and (rank := rank_of(piece[before[left] : stop])) is not None:
            heapq.heappush(heap, (rank, before[left], stop))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class Memo(dict):
    """Pre-token to its ids as little-endian 32-bit integers; computes what it lacks."""

    def __init__(self, codec: Codec):
        self.codec = codec

    def __missing__(self, token: str) -> bytes:
        found = self.codec.encode_piece(token.encode("utf-8", "surrogatepass"))
        if len(token) <= MEMO_MAX_CHARS:
            if len(self) >= MEMO_SIZE:
                self.clear()
            self[token] = found
        return found


class Codec:
    """Encoder and decoder for one vocabulary and split pattern."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self.tokens = tokens
        self.pattern = pattern
        self.whole = PerfectHash(tokens)
        self._open()

    def _open(self) -> None:
        self.ranks = {token: rank for rank, token in enumerate(self.tokens)}
        self.split = regex.compile(self.pattern)
        self.packed = [rank.to_bytes(4, "little") for rank in range(len(self.tokens))]
        self.memo = Memo(self)

    def __getstate__(self) -> dict:
        return {"tokens": self.tokens, "pattern": self.pattern, "whole": self.whole}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._open()

    def encode_piece(self, piece: bytes) -> bytes:
        rank = self.whole.get(piece)
        if rank >= 0:
            return self.packed[rank]
        return b"".join([self.packed[i] for i in merge_bytes(piece, self.ranks)])

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.memo.__getitem__, self.split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        """Bytes of the text that ``ids`` encode."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def load_codec(path: str | None = None) -> Codec:
    """Codec of the rank file at ``path``; by default ``RANK_FILE`` in the folder TOKENIZER_DIR names."""
    return Codec(load_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


def encode_texts(df: DataFrame, codec: Codec, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with ``token_ids`` (little-endian 32-bit ids) and ``n_tokens`` of each whole text.

    A null text counts as empty and gives no tokens. Repeated rows are
    encoded each on their own; an empty table gives an empty result. Other
    columns, whatever their names, are not read.
    """
    limit_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(codec)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for frame in frames:
            ids = [own.encode(t) if isinstance(t, str) else b"" for t in frame.pop("__text")]
            yield frame.assign(token_ids=ids, n_tokens=[len(x) // 4 for x in ids])

    source = df.select(*keep, F.col(text).alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], *ENCODED.fields])
    return source.mapInPandas(run, schema)


def decode_tokens(df: DataFrame, codec: Codec, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with ``decoded``, the bytes that ``token_ids`` stand for (null ids: empty)."""
    shared = df.sparkSession.sparkContext.broadcast(codec)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = frame.pop("__ids")
            yield frame.assign(decoded=[shared.value.decode(x or b"") for x in ids])

    source = df.select(*keep, F.col("token_ids").alias("__ids"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("decoded", T.BinaryType())])
    return source.mapInPandas(run, schema)


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document.

    Columns: doc_id, n_tokens, ids_sha256 (of the ids as little-endian
    32-bit integers), decoded_sha256 (of the bytes the ids decode to).
    """
    limit_batches(spark)
    codec = load_codec(rank_file)
    shared = spark.sparkContext.broadcast(codec)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for frame in frames:
            rows = []
            for text in frame["text"]:
                ids = own.encode(text) if isinstance(text, str) else b""
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()))
            digests = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            yield pd.concat([frame[["doc_id"]].reset_index(drop=True), digests], axis=1)

    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    return docs.mapInPandas(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
