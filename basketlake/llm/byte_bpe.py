"""Byte-level BPE encoding and decoding as tree reductions.

Encoding a piece of text splits its bytes in halves down to short leaves and joins the
encodings of neighbours on the way up.  Two encodings can simply be put side by side when
the two tokens at the seam would also come out if only their own bytes were encoded;
a token sequence all of whose neighbouring pairs pass that test is the encoding of its
text.  Otherwise a window around the seam is encoded again, and grows until the tokens
outside it pass the test at both of its edges.  Decoding concatenates token bytes up a
tree of the same shape.

A text is cut by the vocabulary's split pattern first, and every match is encoded on its
own.  Matches repeat a lot, so each task remembers the ones it has seen.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from basketlake.llm.batches import documents, text_steps

#: The split pattern published with the 50k byte-level vocabularies.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_50k.tiktoken"

LEAF_BYTES = 6
LEAF_TOKENS = 1024
#: Entries that a task remembers before it starts afresh; bounds its memory.
MEMO_ENTRIES = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file (a base64 token and its rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Memo(dict):
    """Remembers what ``make`` returns for a key, up to a number of entries."""

    def __init__(self, make, entries: int = MEMO_ENTRIES):
        super().__init__()
        self.make, self.entries = make, entries

    def __missing__(self, key):
        if len(self) >= self.entries:
            self.clear()
        value = self[key] = self.make(key)
        return value


class ByteBpe:
    """Encodes text to token ids and back, by ranks alone."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.matches = regex.compile(pattern).findall
        self.short = _Memo(self._merge)
        self.side_by_side = _Memo(self._side_by_side)
        self.pieces = _Memo(lambda piece: struct.pack(
            f"<{len(ids := self.encode_piece(piece.encode()))}I", *ids))

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text; an empty text has none."""
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.matches(text))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])

    def encode_piece(self, data: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        if (whole := self.ranks.get(data)) is not None:
            return [whole]
        if len(data) <= LEAF_BYTES:
            return self.short[data]
        half = len(data) // 2
        return self._join(self.encode_piece(data[:half]), self.encode_piece(data[half:]))

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        if self.side_by_side[left[-1], right[0]]:
            return left + right
        before = after = 1
        while True:
            window = b"".join(map(self.tokens.__getitem__, left[-before:] + right[:after]))
            middle = self.short[window] if len(window) <= 32 else self._merge(window)
            stable_left = before >= len(left) or self.side_by_side[left[-before - 1], middle[0]]
            stable_right = after >= len(right) or self.side_by_side[middle[-1], right[after]]
            if stable_left and stable_right:
                return left[:-before] + middle + right[after:]
            before *= 1 if stable_left else 2
            after *= 1 if stable_right else 2

    def _side_by_side(self, pair: tuple[int, int]) -> bool:
        return self._merge(self.tokens[pair[0]] + self.tokens[pair[1]]) == [*pair]

    def _merge(self, data: bytes) -> list[int]:
        """Merge the pair of lowest rank, leftmost first, until no pair is a token."""
        rank = self.ranks.get
        parts: list[bytes | None] = [data[i:i + 1] for i in range(len(data))]
        if len(parts) > 64:
            return self._merge_long(parts)
        while len(parts) > 1:
            pairs = [rank(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
            if (best := min(pairs)) == 1 << 60:
                break
            at = pairs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[x] for x in parts]

    def _merge_long(self, parts: list[bytes | None]) -> list[int]:
        """The same merges in the same order, by a heap over linked parts."""
        n, rank = len(parts), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, parts[i] + parts[i + 1]) for i in range(n - 1)
                if (r := rank(parts[i] + parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, joined = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= n or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j], after[i] = joined, None, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < n:
                    pair = parts[a] + parts[after[a]]
                    if (r := rank(pair)) is not None:
                        heapq.heappush(heap, (r, a, pair))
        return [self.ranks[x] for x in parts if x is not None]


@cache
def _codec(rank_file: str, pattern: str) -> ByteBpe:
    """One codec for each Python worker, so that later tasks find its memory warm."""
    return ByteBpe(read_ranks(rank_file), pattern)


def encode(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every row's text: ``key`` and ``token_ids`` (array of int).

    A null text counts as empty and gives an empty array.  Other columns are not kept,
    so their names cannot clash.  ``rank_file`` is a path that every node can open.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file, pattern)
        for batch, texts in text_steps(batches):
            ids = [codec.encode(x or "").view("<i4") for x in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.list_(pa.int32()))], [key, "token_ids"])

    rows = docs.select(docs[key], docs[text].alias("text"))
    return rows.mapInArrow(run, f"`{key}` {rows.dtypes[0][1]}, token_ids array<int>")


def decode(tokens: DataFrame, rank_file: str, key: str = "doc_id",
           ids: str = "token_ids") -> DataFrame:
    """The bytes that each row's token ids stand for: ``key`` and ``decoded`` (binary).

    Null ids count as none and give empty bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file, SPLIT_PATTERN)
        for batch in batches:
            found = [codec.decode(np.array(x or [], "<u4")) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())],
                                             [key, "decoded"])

    rows = tokens.select(tokens[key], tokens[ids].alias("ids"))
    return rows.mapInArrow(run, f"`{key}` {rows.dtypes[0][1]}, decoded binary")


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode each document, decode the ids again, and digest both.

    One row per document: ``n_tokens``, the SHA-256 of the ids as little-endian unsigned
    32-bit integers, and that of the decoded bytes.  Both directions run in one pass over
    the text, so no token list leaves its task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file, SPLIT_PATTERN)
        for batch, texts in text_steps(batches):
            ids = [codec.encode(x or "") for x in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array(map(len, ids), pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                pa.array([hashlib.sha256(codec.decode(x)).hexdigest() for x in ids]),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip digests of all documents, with the vocabulary in ``$TOKENIZER_DIR``."""
    return round_trip_digests(documents(spark, folder),
                              os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
