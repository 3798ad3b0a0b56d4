"""Packing token sequences by minimum bin slack.

A document's ids are cut into full windows; what is left over joins a pool.  Each window
then starts with the longest piece in the pool, and a subset-sum search over the multiset
of remaining lengths finds the lengths that bring it closest to full: one big integer
holds the reachable sums as bits, and walking back through its earlier states gives how
many pieces of each length to take.  If a gap stays, the next longest piece is cut to fit
it, so only the end of a pool leaves a short rest.  That rest is cut at powers of two, the
lengths that need no padding.

Packing happens in the task that tokenised the documents, pool by pool, so no token is
shuffled and memory stays bounded.
"""

from __future__ import annotations

import os
import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlake.llm.batches import documents, text_steps

VOCABULARY_FILE = "word_bpe_49k.json"
WINDOW = 2048
#: Tokens that a pool holds before it is packed to the end.
POOL_TOKENS = 4_000_000
MEMO_ENTRIES = 900_000
PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


class WordTokenizer:
    """Token ids of texts, remembering each word between white space.

    The vocabulary drops white space and never merges across it, so words can be encoded
    one by one; it also lower-cases, so words are remembered in lower case.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; none for null."""
        words = [(text or "").encode().lower().split() for text in texts]
        if len(self.known) > MEMO_ENTRIES:
            self.known = {}
        self._learn(set().union(*words).difference(self.known))
        return [b"".join(map(self.known.__getitem__, own)) for own in words]

    def _learn(self, words: set[bytes]) -> None:
        # A final stop or comma after a letter is a token of its own.
        marked = {w for w in words if len(w) > 1 and w[-1] in b".," and w[-2:-1].isalpha()}
        plain = (words - marked | {w[:-1] for w in marked} | {b".", b","}).difference(self.known)
        # The vocabulary's clean-up and splitting leave ASCII letters as they are.
        ascii_words = list(filter(bytes.isalpha, plain))
        merge = self.tokenizer.model.tokenize
        for w in ascii_words:
            self.known[w] = _packed([token.id for token in merge(w.decode())])
        others = list(plain.difference(ascii_words))
        found = self.tokenizer.encode_batch_fast([w.decode() for w in others],
                                                 add_special_tokens=False)
        self.known.update(zip(others, (_packed(x.ids) for x in found)))
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1:]]) for w in marked)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def _tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    return WordTokenizer(path)


def closest_fill(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest to ``room``.

    ``lengths`` holds the keys of ``counts`` in descending order.
    """
    reachable, within, steps = 1, (1 << room + 1) - 1, []
    for length in lengths:
        if length > room:
            continue
        left, group = min(counts[length], room // length), 1
        while left:
            take = min(group, left)
            steps.append((length, take, reachable))
            reachable |= reachable << length * take & within
            left, group = left - take, group * 2
        if reachable >> room:
            break
    total, chosen = reachable.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return dict(chosen)


class Pool:
    """Pieces shorter than a window, by length."""

    def __init__(self, window: int):
        self.window = window
        self.pieces: dict[int, list] = defaultdict(list)
        self.tokens = 0

    def add(self, piece: tuple) -> None:
        """``piece``: document, its first id's place, ids as bytes, the document's length."""
        self.pieces[len(piece[2]) // 4].append(piece)
        self.tokens += len(piece[2]) // 4

    def take(self, length: int) -> tuple:
        own = self.pieces[length]
        piece = own.pop()
        if not own:
            del self.pieces[length]
        self.tokens -= length
        return piece

    def cut(self, length: int) -> tuple:
        """Up to ``length`` ids from the longest piece; the rest stays."""
        doc, start, ids, total = self.take(max(self.pieces))
        if len(ids) > 4 * length:
            self.add((doc, start + length, ids[4 * length:], total))
        return doc, start, ids[:4 * length], total

    def sequences(self) -> Iterator[list[tuple]]:
        """Empty the pool into full sequences, then into rests of power-of-two lengths."""
        while self.tokens >= self.window:
            lengths = sorted(self.pieces, reverse=True)
            sequence = [self.take(lengths[0])]
            counts = {n: len(own) for n, own in self.pieces.items()}
            for length, n in closest_fill(counts, sorted(counts, reverse=True),
                                          self.window - lengths[0]).items():
                sequence += [self.take(length) for _ in range(n)]
            yield self._filled(sequence, self.window)
        while self.tokens:
            yield self._filled([], 1 << self.tokens.bit_length() - 1)

    def _filled(self, sequence: list[tuple], size: int) -> list[tuple]:
        held = sum(len(piece[2]) for piece in sequence) // 4
        while held < size:
            sequence.append(self.cut(size - held))
            held += len(sequence[-1][2]) // 4
        return sequence


def pack(docs: DataFrame, vocabulary_file: str, window: int = WINDOW, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens.

    Returns one row per piece of a document: its ids (little-endian unsigned 32-bit
    integers), where it starts in the document, and its sequence and place there.  A
    document is its text's ids and ``end_id``; a null or empty text is ``end_id`` alone.
    Pieces of a sequence follow each other without gaps.  Only ``doc_id`` and ``text`` of
    the input matter; an empty table gives no pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, pool = _tokenizer(vocabulary_file), Pool(window)
        end = _packed([end_id])
        next_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def place(sequence: list[tuple]) -> None:
            nonlocal next_id
            offset = 0
            for doc, start, ids, total in sequence:
                rows.append((doc, start, len(ids) // 4, ids, total, next_id, offset))
                offset += len(ids) // 4
            next_id += 1

        def filled() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays(
                [pa.array(x, pa.binary() if i == 3 else pa.int64())
                 for i, x in enumerate(zip(*rows))],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            rows.clear()
            return made

        for batch, texts in text_steps(batches):
            for doc, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(texts)):
                ids += end
                total = len(ids) // 4
                full = total - total % window
                for start in range(0, full, window):
                    place([(doc, start, ids[4 * start:4 * (start + window)], total)])
                if full < total:
                    pool.add((doc, full, ids[4 * full:], total))
            if pool.tokens >= POOL_TOKENS:
                for sequence in pool.sequences():
                    place(sequence)
            if rows:
                yield filled()
        for sequence in pool.sequences():
            place(sequence)
        if rows:
            yield filled()

    return docs.select(docs["doc_id"], docs["text"]).mapInArrow(run, PIECES)


def packed_pieces(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """The pieces of :func:`pack` with a checksum in place of their ids."""
    pieces = pack(docs, vocabulary_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def pack_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents, with the vocabulary in ``$TOKENIZER_DIR``."""
    return packed_pieces(documents(spark, folder),
                         os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
