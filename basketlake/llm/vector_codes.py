"""Product codes of vectors, with codebooks from exact ball k-means.

Vectors become integers and are cut into ``PARTS`` equal parts.  Each part position has a
codebook; a vector's code is the nearest entry for each of its parts.

An entry and the parts assigned to it form a ball.  A part at distance ``d`` from its entry
can only be nearer to another entry if that one lies within ``2 d`` of its own entry.  So a
ball's radius says which entries are its neighbours at all, parts in its core have none
within reach and stay without further work, and rings around the core are compared with as
many of the nearest neighbours as they can reach.  All distances are squares of integers,
so the result equals that of comparing every part with every entry.

Each round stores the vectors with their codes, and each task adds its sums per entry as
further rows, so the next codebooks cost no second pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlake.llm.batches import stored

PARTS = 4
#: Entries of a codebook; an entry's number fits one byte.
ENTRIES = 256
ROUNDS = 4
#: Components count as at most this far from 0, so that squared distances stay exact.
FARTHEST = 1 << 22
#: Rings of a ball end where so many entries are within reach.
RINGS = (1, 8, 32, 96, ENTRIES)
#: Vectors that one numpy step works on.
STEP = 32_768


def whole_numbers(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id``, ``label`` and the components times ``scale``, rounded down, in ``x``.

    Vectors that are null or have a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    parts = F.transform("embedding", lambda x: F.greatest(F.least(
        F.floor(x.cast("double") * scale), F.lit(FARTHEST)), F.lit(-FARTHEST)).cast("int"))
    return stored(vectors.where(finite).select("vec_id", "label", parts.alias("x")), "whole-vectors")


class Codebooks:
    """The entries of all part positions, and which of them are near to each other."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.float64)
        self.squares = (self.entries ** 2).sum(axis=2)
        gaps = (self.squares[:, :, None] + self.squares[:, None]
                - 2 * self.entries @ self.entries.transpose(0, 2, 1))
        self.near = gaps.argsort(axis=2, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.near, axis=2)

    def assign(self, part: int, x: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row of ``x``, and its squared distance.

        ``codes`` are the rows' entries so far, whatever they are; of entries equally near,
        the first wins.
        """
        entries, squares = self.entries[part], self.squares[part]
        codes = codes.astype(np.int64)
        error = ((x - entries[codes]) ** 2).sum(axis=1)
        order = np.argsort(codes, kind="stable")
        ends = np.searchsorted(codes[order], np.arange(len(entries) + 1))
        for ball in np.flatnonzero(np.diff(ends)).tolist():
            rows = order[ends[ball]:ends[ball + 1]]
            # How many entries each row could be nearer to, its own included.
            reach = np.searchsorted(self.gaps[part, ball], 4 * error[rows], "right")
            for inner, outer in zip(RINGS, RINGS[1:]):
                inside = (reach > inner) & (reach <= outer)
                ring = rows[inside]
                if len(ring):
                    near = np.sort(self.near[part, ball, :reach[inside].max()])
                    away = squares[near] - 2 * x[ring] @ entries[near].T
                    best = away.argmin(axis=1)
                    codes[ring] = near[best]
                    error[ring] = away[np.arange(len(ring)), best] + (x[ring] ** 2).sum(axis=1)
        return codes, error


def _cut(lists: pa.ListArray, width: int) -> np.ndarray:
    """Rows of integers as an array ``[row, part, place]``; short ones end in zeros."""
    values, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    found = np.zeros((len(lists), PARTS * width))
    found[np.arange(PARTS * width) < sizes[:, None]] = values
    return found.reshape(len(found), PARTS, width)


def _assigned(coded: DataFrame, books: Codebooks, width: int) -> DataFrame:
    """Assign all vectors, and add rows with the sums of the parts at each entry (``slot``)."""
    shared = coded.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((PARTS * ENTRIES, width), np.int64), np.zeros(PARTS * ENTRIES, np.int64)
        schema = None
        for whole in batches:
            schema = whole.schema
            for start in range(0, whole.num_rows, STEP):
                batch = whole.slice(start, STEP)
                x = _cut(batch["x"], width)
                old = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, PARTS)
                codes, error = np.empty_like(old), np.zeros(len(x))
                for part in range(PARTS):
                    codes[:, part], own = shared.value.assign(part, x[:, part], old[:, part])
                    error += own
                    slots = codes[:, part].astype(np.int64) + part * ENTRIES
                    counts += np.bincount(slots, minlength=len(counts))
                    np.add.at(sums, slots, x[:, part].astype(np.int64))
                columns = {"code": pa.array([x.tobytes() for x in codes], pa.binary()),
                           "error": pa.array(error.astype(np.int64))}
                yield pa.RecordBatch.from_arrays(
                    [columns.get(name, batch[name]) for name in schema.names], schema=schema)
        met = np.flatnonzero(counts)
        if len(met):
            columns = {"slot": pa.array(met, pa.int32()), "n": pa.array(counts[met]),
                       "total": pa.array(sums[met].tolist(), pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_arrays(
                [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(len(met), f.type)
                 for f in schema], schema=schema)

    schema = T.StructType([T.StructField(f.name, f.dataType) for f in coded.schema])
    return stored(coded.where("slot IS NULL").mapInArrow(run, schema), "coded-vectors")


def _moved(coded: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Each entry as the mean of its parts, rounded down; unused entries stay."""
    width = entries.shape[2]
    rows = coded.where("slot IS NOT NULL").groupBy("slot").agg(
        F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(width)]).collect()
    entries = entries.copy()
    for slot, n, *total in rows:
        entries[slot // ENTRIES, slot % ENTRIES] = np.array(total) // n
    return entries


def codebooks_and_codes(numbers: DataFrame, rounds: int = ROUNDS) -> tuple[np.ndarray, DataFrame]:
    """Codebooks ``[part, entry, place]`` and the vectors with ``code`` (a byte a part) and ``error``.

    Codebooks start as the parts of the vectors with the smallest ids.
    """
    longest = numbers.agg(F.max(F.size("x"))).first()[0] or 0
    width = -(-longest // PARTS)
    first = numbers.orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(ENTRIES).select("x").toArrow()
    entries = _cut(first["x"].combine_chunks(), width).transpose(1, 0, 2).astype(np.int64)
    coded = numbers.select(
        "*", F.lit(bytes(PARTS)).alias("code"), F.lit(0).cast("bigint").alias("error"),
        F.lit(None).cast("int").alias("slot"), F.lit(None).cast("bigint").alias("n"),
        F.lit(None).cast("array<bigint>").alias("total"))
    for _ in range(rounds if len(first) else 0):
        coded = _assigned(coded, Codebooks(entries), width)
        entries = _moved(coded, entries)
    if len(first):
        coded = _assigned(coded, Codebooks(entries), width)
    return entries, coded.where("slot IS NULL").select("vec_id", "label", "code", "error")


def compress(vectors: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Codes of all vectors, and how far they are from them.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of numbers) and ``label``; other
    columns are neither read nor kept.  Returns one row for each row with a usable vector:
    ``vec_id``, ``code`` (two hexadecimal digits a part), ``error`` (the squared distance),
    ``label_error`` (the sum of ``error`` over equal labels, null being one of them) and
    ``codebooks_sha256``.  Vectors that are null or hold a null or non-finite component are
    left out; shorter vectors than the longest count as if they ended in zeros.  Repeated
    ids and vectors are rows like any other.
    """
    entries, coded = codebooks_and_codes(whole_numbers(vectors), rounds)
    digest = hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()
    of_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, coded["label"].eqNullSafe(of_label["of"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def compress_job(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors in a folder's ``embeddings``."""
    return compress(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
