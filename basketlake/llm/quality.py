"""A quality classifier: ordinal regression on graded ratings.

All grades share one weight per hashed feature of the text; ordered thresholds separate
them.  With score ``s`` and thresholds ``t``, the chance of a grade above ``k`` is
``1 / (1 + exp(t[k] - s))``.  That gives an expected grade to rank by and a tail
probability to select by.

Features are binary: which words and word beginnings a text has, and in which tenth its
shares of capitals, of symbols and of repeated words lie.  Runs between white space that are
no words of an alphabet with ASCII letters, or very long, give all their short strings of
characters, as scripts without spaces need.  The weights are fitted in numpy on a
bounded sample of rated documents; an L1 penalty leaves most of them at zero, so long
texts don't add up noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm.batches import documents, text_steps, where_text

FEATURES = 1 << 18
BEGINNING = 5
#: Runs of more bytes are cut into overlapping strings of this many characters.
LONGEST_WORD = 24
STRING_CHARS = 3
#: Rated documents that the weights are fitted on: those with the smallest hashed ids.
SAMPLE_DOCS = 12_000
STEPS = 120
PENALTY = 5e-4
#: Documents with at least this chance of the best grade are kept.
KEEP_CHANCE = 0.5

CAPITALS, SYMBOLS = np.zeros(256, bool), np.zeros(256, bool)
CAPITALS[ord("A"):ord("Z") + 1] = True
SYMBOLS[[ord(c) for c in "!#$%&*+/<=>@\\^_`{|}~"]] = True


_LETTERS = bytes(range(ord("a"), ord("z") + 1))


def strings_of(run: bytes) -> Iterator[bytes]:
    """All strings of ``STRING_CHARS`` characters in a run, or the whole of a shorter one."""
    text = run.decode()
    for i in range(max(1, len(text) - STRING_CHARS + 1)):
        yield text[i:i + STRING_CHARS].encode()


def features(text: str | None) -> np.ndarray:
    """The hashed features of a text, each once; a null text is empty."""
    data = (text or "").encode()
    words = data.lower().split()
    seen = np.frombuffer(data, np.uint8)
    shares = {b" capitals": CAPITALS[seen].sum() / max(len(data), 1),
              b" symbols": 4 * SYMBOLS[seen].sum() / max(len(data), 1),
              b" repeats": sum(map(bytes.__eq__, words, words[1:])) / max(len(words), 1)}
    different = set(words)
    named = different | {w[:BEGINNING] for w in different}
    for run in different:
        if len(run) > LONGEST_WORD or not run.isascii() and run.translate(None, _LETTERS) == run:
            named.discard(run)
            named.discard(run[:BEGINNING])
            named.update(strings_of(run))
    named.update(b"%s %d" % (name, min(9, 10 * share)) for name, share in shares.items())
    return np.unique(np.fromiter(map(crc32, named), np.int64, len(named)) % FEATURES)


def _sums(weights: np.ndarray, found: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of weights for each text; every text has at least one feature."""
    return np.add.reduceat(weights[found], starts) if len(starts) else np.zeros(0)


@dataclass
class OrdinalModel:
    """Shared weights, and one threshold between each grade and the next."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: list[str | None]) -> np.ndarray:
        """The chance of a grade above each threshold, one row per text; 0 without words."""
        found = [features(x) for x in texts]
        starts = np.cumsum([0, *map(len, found)])[:-1]
        score = _sums(self.weights, np.concatenate(found), starts)
        chance = _chance(score[:, None] - self.thresholds)
        chance[[not (x or "").strip() for x in texts]] = 0
        return chance

    def kept(self, texts: list[str | None], keep_chance: float) -> np.ndarray:
        return self.above(texts)[:, -1] >= keep_chance


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(grades: np.ndarray, found: np.ndarray, sizes: np.ndarray, steps: int = STEPS,
        penalty: float = PENALTY) -> OrdinalModel:
    """Fit weights and thresholds by proximal gradient steps scaled per feature.

    ``grades`` start at 0; ``found`` has the features of all texts, ``sizes`` how many
    each has.
    """
    levels, n = int(grades.max(initial=1)), max(len(grades), 1)
    at_most = np.array([(grades <= k).mean() if len(grades) else 0.5 for k in range(levels)])
    at_most = at_most.clip(1e-3, 1 - 1e-3)
    model = OrdinalModel(np.zeros(FEATURES), np.log(at_most / (1 - at_most)))
    starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
    squares, bound_squares = np.full(FEATURES, 1e-12), np.full(levels, 1e-12)
    for _ in range(steps if len(grades) else 0):
        score = _sums(model.weights, found, starts)
        edge = _chance(score[:, None] - np.concatenate([[-np.inf], model.thresholds, [np.inf]]))
        low, high = edge[np.arange(n), grades], edge[np.arange(n), grades + 1]
        pull = (1 - low - high) / n
        slope = np.bincount(found, pull[owner], FEATURES)
        squares += slope ** 2
        rate = 0.5 / np.sqrt(squares)
        moved = model.weights + rate * slope
        model.weights = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        inside = np.maximum(low - high, 1e-9)
        bound = np.array([(high * (1 - high) / inside)[grades == k].sum()
                          - (low * (1 - low) / inside)[grades == k + 1].sum()
                          for k in range(levels)]) / n
        bound_squares += bound ** 2
        model.thresholds = np.maximum.accumulate(
            model.thresholds + 0.2 * bound / np.sqrt(bound_squares))
    return model


def rated_sample(docs: DataFrame, labels: DataFrame,
                 sample_docs: int = SAMPLE_DOCS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grades and features of at most ``sample_docs`` rated documents, for :func:`fit`.

    The grade counts the checks a document passed: 2 for good and harmless, 1 for one of
    the two, 0 for neither.  Ratings with a null, and documents without text, are left out.
    """
    rated = labels.where("quality is not null and toxic is not null").select(
        F.col("doc_id").alias("rated_id"), (F.col("quality") + 1 - F.col("toxic")).alias("grade"))
    rated = rated.orderBy(F.xxhash64("rated_id"), "grade").limit(sample_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_steps(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([features(x).astype("<i4").tobytes() for x in texts])],
                ["grade", "found"])

    # The sample's ids are few by its bound, so every task can hold them.
    rows = docs.join(F.broadcast(rated), docs["doc_id"] == rated["rated_id"]).where(
        "text is not null").select("grade", docs["text"])
    rows = rows.mapInArrow(run, "grade int, found binary").toArrow()
    found = [np.frombuffer(x, "<i4") for x in rows["found"].to_pylist()]
    return (rows["grade"].to_numpy(), np.concatenate([np.zeros(0, np.int32), *found]),
            np.array([len(x) for x in found], int))


def grade(docs: DataFrame, model: OrdinalModel, keep_chance: float = KEEP_CHANCE) -> DataFrame:
    """Every document's expected grade, its chance of the best grade, and whether to keep it.

    A null text, or one without words, has expected grade and chance 0 and is not kept.
    Only ``doc_id`` and ``text`` are read; other columns are not kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_steps(batches):
            above = shared.value.above(texts)
            best = above[:, -1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(above.sum(axis=1)), pa.array(best),
                 pa.array(best >= keep_chance)],
                ["doc_id", "expected_grade", "best_chance", "kept"])

    return docs.select(docs["doc_id"], docs["text"]).mapInArrow(
        run, "doc_id bigint, expected_grade double, best_chance double, kept boolean")


def grade_all(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the model on rated documents and grade all of ``docs``.

    Without any ratings every document has chance 0.5 and is kept.
    """
    return grade(docs, fit(*rated_sample(docs, labels)))


def keep_good(docs: DataFrame, labels: DataFrame, keep_chance: float = KEEP_CHANCE) -> DataFrame:
    """The rows of ``docs`` that :func:`grade_all` would keep, with all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(fit(*rated_sample(docs, labels)))

    def kept(texts: list[str | None]) -> np.ndarray:
        return model.value.kept(texts, keep_chance)

    return where_text(docs, kept)


def grade_job(spark: SparkSession, folder: str) -> DataFrame:
    """Grade all documents of a folder by its ``labels``."""
    return grade_all(documents(spark, folder),
                     spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
