"""Scoring texts with a log-bilinear neural language model.

The model predicts a token's class from the classes of the tokens before it.  The most
frequent tokens are classes of their own; others share a class by their last two bytes.
Each context position scales the vectors of its token, and their sum is compared with a
vector per group of classes and then with one per class of the group.  Both levels are
trained by noise-contrastive estimation.  For scores, matrix products over all groups and
over all classes of the group normalise them.  Within a shared class, a token is as likely
as its count in the corpus says, with one more for a token never seen, so the probabilities
of all tokens sum to one.

Vectors and counts cover every training document, each once.  Each task trains the vectors
on its own documents from the same start; their average, weighted by how often a task met
each class, is the model.  It is added up in levels, so no task adds more than ``FAN``
models.  A bounded table of the most frequent tokens goes to all tasks; the counts of the
others are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm.batches import documents, stored, text_steps

OWN_CLASS = 4_064
SHARED_CLASSES = 32
CLASSES = OWN_CLASS + SHARED_CLASSES
#: Classes of a group, which are neighbours by frequency.  Class numbers fit 16 bits.
GROUP = 64
GROUPS = CLASSES // GROUP
CONTEXT = 4
WIDTH = 16
#: Frequent tokens whose counts go to every task.
KNOWN_TOKENS = 250_000
#: Places of texts that are scored together, and that a training step learns from.
SCORED = 8_192
BATCH = 4_096
#: Groups, and classes of each group, that a training step draws as noise.
NOISE_GROUPS = 32
NOISE_CLASSES = 8
RATE = 0.2
#: Parts of the model that are averaged in tasks of their own.
SLICES = 16
#: Models that one task adds up, and levels of such tasks.
FAN = 128
LEVELS = 3
#: Different tokens that a task counts before it passes the counts on.
COUNTED_TOKENS = 400_000
#: The token after a text's last word.  It holds white space, so no word is equal to it.
END = b"\n"


def held_out(folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept from training, by the checksum of its id; never without one."""
    spot = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return F.coalesce(spot == fold, F.lit(False))


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and one end."""
    return [*(text or "").encode().lower().split(), END]


def shared_class(token: bytes) -> int:
    return OWN_CLASS + crc32(token[-2:]) % SHARED_CLASSES


def token_counts(docs: DataFrame) -> DataFrame:
    """``token`` (binary), its count ``n`` and its shared class, over all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                ["token", "n"])
            counts.clear()
            return made

        for _, texts in text_steps(batches):
            for text in texts:
                counts.update(tokens_of(text))
            if len(counts) > COUNTED_TOKENS:
                yield counted()
        yield counted()

    counts = docs.select(docs["doc_id"], docs["text"]).mapInArrow(run, "token binary, n bigint")
    last = F.crc32(F.expr("substring(token, -2, 2)")) % SHARED_CLASSES + OWN_CLASS
    return counts.groupBy("token").agg(F.sum("n").alias("n")).withColumn("shared", last)


def log_share(logits: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The log of each row's ``own`` column's share among the exponentials of all columns."""
    np.clip(logits, -80, 80, out=logits)
    picked = logits[np.arange(len(own)), own]
    return picked - np.log(np.exp(logits, out=logits).sum(axis=1))


def likely(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -80, 80)))


def by_group(classes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that sorts places by the group of their class, and each group's span in it."""
    groups = (classes // GROUP).astype(np.int16)
    order = np.argsort(groups, kind="stable")
    ends = np.searchsorted(groups[order], np.arange(GROUPS + 1)).tolist()
    return order, [(g, slice(*ends[g:g + 2])) for g in range(GROUPS) if ends[g] < ends[g + 1]]


def spans(classes: np.ndarray, at: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut texts into spans of ``size`` places, each after its ``CONTEXT``.

    ``at`` says in rising order which places count; a span comes with those in it, as places
    after the context.
    """
    starts = np.arange(CONTEXT, len(classes), size)
    for start, own in zip(starts.tolist(), np.split(at, np.searchsorted(at, starts[1:]))):
        if len(own):
            yield classes[start - CONTEXT:start + size], own - start


@dataclass
class Model:
    """Vectors of context classes, scales of context positions, and vectors of groups and classes."""

    context: np.ndarray
    scales: np.ndarray
    heads: np.ndarray
    head_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.context, self.scales, self.heads, self.head_bias, self.output, self.bias]

    def before(self, classes: np.ndarray, here: np.ndarray) -> list[np.ndarray]:
        """For each context position, the vectors there of the places ``here`` after the context."""
        return [self.context.take(classes[here + CONTEXT - 1 - i], axis=0) for i in range(CONTEXT)]

    def hidden(self, vectors: list[np.ndarray]) -> np.ndarray:
        """The sum of the context positions' scaled vectors."""
        scales = [np.tile(scale, len(vectors[0])) for scale in self.scales]
        return sum(v.ravel() * scale for v, scale in zip(vectors, scales)).reshape(-1, WIDTH)

    def log_chances(self, classes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of the classes at places ``at``, given those before."""
        found = [np.zeros(0)]
        for near, here in spans(classes, at, SCORED):
            own = near[CONTEXT + here]
            order, groups = by_group(own)
            own = own[order]
            hidden = self.hidden(self.before(near, here[order]))
            chances = log_share(hidden @ self.heads.T + self.head_bias, own // GROUP)
            for g, rows in groups:
                inside = slice(g * GROUP, (g + 1) * GROUP)
                chances[rows] += log_share(hidden[rows] @ self.output[inside].T + self.bias[inside],
                                           own[rows] - inside.start)
            found.append(np.empty(len(own)))
            found[-1][order] = chances
        return np.concatenate(found) / math.log(10)


def untrained(share: np.ndarray) -> Model:
    """A model that gives each class about its ``share``, whatever the context."""
    rng = np.random.default_rng(0)

    def vectors(n: int) -> np.ndarray:
        return rng.normal(0, 0.1, (n, WIDTH)).astype(np.float32)

    return Model(vectors(CLASSES + 1), np.ones((CONTEXT, WIDTH), np.float32), vectors(GROUPS),
                 np.log(share.reshape(GROUPS, GROUP).sum(axis=1)).astype(np.float32),
                 vectors(CLASSES), np.log(share).astype(np.float32))


def summed(columns: Iterable[np.ndarray], by: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers in ``by``, and the sums of each column over equal ones."""
    numbers, place = np.unique(by.astype(np.int16), return_inverse=True)
    return numbers, np.stack([np.bincount(place, x, len(numbers)) for x in columns], axis=1)


class Trainer:
    """Noise-contrastive estimation: tells what texts have from what chance would put there.

    A batch draws its noise once: groups by their share in the corpus, and places within a
    group, whose classes are about equally frequent.
    """

    def __init__(self, start: Model):
        self.model = Model(*(x.copy() for x in start.weights()))
        self.squares = [np.ones_like(x) for x in start.weights()]
        self.seen = np.zeros(CLASSES + 1)
        self.rng = np.random.default_rng(0)
        share = np.exp(start.head_bias.astype(np.float64))
        self.share = share / share.sum()
        # What a guess must exceed to be more likely real than noise.
        self.group_noise = np.log(NOISE_GROUPS * self.share).astype(np.float32)
        self.class_noise = np.float32(math.log(NOISE_CLASSES / GROUP))

    def train(self, classes: np.ndarray, at: np.ndarray) -> None:
        """Learn to predict the classes at places ``at`` from those before."""
        self.seen += np.bincount(classes, minlength=CLASSES + 1)
        for near, here in spans(classes, at, BATCH):
            self.step(near, here)

    def step(self, classes: np.ndarray, here: np.ndarray) -> None:
        model, own = self.model, classes[CONTEXT + here]
        order, groups = by_group(own)
        here, own = here[order], own[order]
        group, first = own // GROUP, [rows.start for _, rows in groups]
        met = np.array([g for g, _ in groups])
        vectors = model.before(classes, here)
        hidden = model.hidden(vectors)

        # Slopes are how far each guess is from the truth.
        times = self.rng.multinomial(NOISE_GROUPS, self.share).astype(np.float32)
        drawn = np.flatnonzero(times)
        level = model.head_bias - self.group_noise
        heads = model.heads.take(group, axis=0)
        true = 1 - likely(np.einsum("nw,nw->n", hidden, heads) + level[group])
        false = -times[drawn] * likely(hidden @ model.heads[drawn].T + level[drawn])
        back = true[:, None] * heads + false @ model.heads[drawn]
        moves = [(2, met, np.add.reduceat(true[:, None] * hidden, first)),
                 (3, met, np.add.reduceat(true, first)),
                 (2, drawn, false.T @ hidden), (3, drawn, false.sum(axis=0))]

        # The same places in every group are noise for the texts' classes in it.
        output = model.output.take(own, axis=0)
        true = 1 - likely(np.einsum("nw,nw->n", hidden, output) + model.bias[own] - self.class_noise)
        back += true[:, None] * output
        drawn = met[:, None] * GROUP + self.rng.permutation(GROUP)[:NOISE_CLASSES]
        noise, level = model.output[drawn], model.bias[drawn] - self.class_noise
        false = np.concatenate([hidden[rows] @ x.T + y for (_, rows), x, y in zip(groups, noise, level)])
        false = -likely(false)
        slopes = np.empty_like(noise)
        for (_, rows), x, slope in zip(groups, noise, slopes):
            back[rows] += false[rows] @ x
            np.matmul(false[rows].T, hidden[rows], out=slope)
        moves += [(4, drawn, slopes), (5, drawn, np.add.reduceat(false, first))]
        numbers, slopes = summed([*(true * x for x in np.ascontiguousarray(hidden.T)), true], own)
        moves += [(4, numbers, slopes[:, :-1]), (5, numbers, slopes[:, -1])]

        # One row for each component: long rows are quick to scale and add.
        every = np.zeros((WIDTH, len(classes) - CONTEXT), np.float32)
        every[:, here] = back.T
        shares = np.zeros((WIDTH, len(classes)), np.float32)
        for i, scale in enumerate(model.scales):
            shares[:, CONTEXT - 1 - i:len(classes) - 1 - i] += every * scale[:, None]
        moves += [(0, *summed(shares, classes)), (1, np.arange(CONTEXT), np.stack(
            [np.einsum("nw,nw->w", back, v) for v in vectors]))]
        for which, rows, slope in moves:
            weight, squares = model.weights()[which], self.squares[which]
            rows, slope = rows.ravel(), slope.astype(np.float32).reshape(-1, *weight.shape[1:])
            square = squares.take(rows, axis=0) + slope * slope
            squares[rows] = square
            weight[rows] = weight.take(rows, axis=0) + np.float32(RATE) * slope / np.sqrt(square)

    def weighed(self) -> np.ndarray:
        """All weights times how often their class was met, after those numbers themselves."""
        total = self.seen[:CLASSES].sum()
        by = [self.seen[:, None], total, total, total, self.seen[:CLASSES, None], self.seen[:CLASSES]]
        by = [np.broadcast_to(n, x.shape).ravel() for n, x in zip(by, self.model.weights())]
        flat = [x.ravel() for x in self.model.weights()]
        return np.stack([np.concatenate(by), np.concatenate(by) * np.concatenate(flat)])


def averaged(start: Model, sums: np.ndarray) -> Model:
    """The average of trained models from the sum of their :meth:`Trainer.weighed`."""
    flat = np.concatenate([x.ravel() for x in start.weights()])
    met = sums[0] > 0
    flat[met] = sums[1][met] / sums[0][met]
    ends = np.cumsum([x.size for x in start.weights()])[:-1]
    return Model(*(x.reshape(old.shape) for x, old in zip(np.split(flat, ends), start.weights())))


@dataclass
class Scorer:
    """What tasks need to score texts: frequent tokens, totals and the model."""

    tokens: list[bytes]
    counts: np.ndarray
    total: int
    distinct: int
    mass: np.ndarray
    model: Model | None = None
    places: dict[bytes, int] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"places": {}}

    def classes(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """Classes and table places of all tokens, each text after ``CONTEXT`` starts.

        Also the places of texts' tokens in those arrays, the number of tokens of each text,
        and the tokens that the table lacks.
        """
        if not self.places:
            self.places = {token: i for i, token in enumerate(self.tokens)}
            shared = np.fromiter(map(shared_class, self.tokens), np.int64, len(self.tokens))
            self.class_of = np.where(np.arange(len(shared)) < OWN_CLASS, np.arange(len(shared)),
                                     shared)
        split = [tokens_of(text) for text in texts]
        sizes = np.array([len(x) for x in split])
        flat = [token for own in split for token in own]
        place = np.fromiter(map(self.places.get, flat, [-1] * len(flat)), np.int64, len(flat))
        at = np.arange(len(flat)) + CONTEXT * np.repeat(np.arange(1, len(sizes) + 1), sizes)
        classes = np.full(len(flat) + CONTEXT * len(sizes), CLASSES)
        rare = np.flatnonzero(place < 0)
        rare_tokens = [flat[i] for i in rare.tolist()]
        found = self.class_of[place] if len(self.tokens) else place.copy()
        found[rare] = np.fromiter(map(shared_class, rare_tokens), np.int64, len(rare))
        classes[at] = found
        return classes, place, at, sizes, rare, rare_tokens

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """Per text: tokens, those in the table, base and model scores, and rare tokens.

        Both scores still lack the log10 of one more than the count of each rare token.
        """
        classes, place, at, sizes, rare, rare_tokens = self.classes(texts)
        starts = np.cumsum(sizes) - sizes
        known = place >= 0
        counted = np.zeros(len(place))
        counted[known] = np.log10(self.counts[place[known]] + 1)
        model = self.model.log_chances(classes, at)
        shared = classes[at] >= OWN_CLASS
        model[shared] += counted[shared] - np.log10(self.mass[classes[at[shared]]])
        base = np.add.reduceat(counted, starts) - sizes * math.log10(self.total + self.distinct + 1)
        owner = np.searchsorted(starts, rare, "right") - 1
        ends = np.searchsorted(owner, np.arange(len(sizes) + 1))
        own = [rare_tokens[a:b] for a, b in zip(ends, ends[1:])]
        return sizes, np.add.reduceat(known, starts, dtype=int), base, np.add.reduceat(model, starts), own


def learn(docs: DataFrame, counts: DataFrame, known_tokens: int = KNOWN_TOKENS) -> Scorer:
    """Totals, frequent tokens and the trained model, from training documents."""
    top = counts.orderBy(F.desc("n"), "token").limit(known_tokens).toArrow()
    tokens, n = top["token"].to_pylist(), top["n"].to_numpy()
    mass = np.ones(CLASSES)
    total = distinct = 0
    for row in counts.groupBy("shared").agg(F.sum("n"), F.count("*")).collect():
        mass[row[0]] += row[1] + row[2]
        total, distinct = total + row[1], distinct + row[2]
    for token, count in zip(tokens[:OWN_CLASS], n.tolist()):
        mass[shared_class(token)] -= count + 1
    share = mass - 1
    share[:min(OWN_CLASS, len(n))] = n[:OWN_CLASS]
    start = untrained((share + 1) / (share + 1).sum())
    scorer = Scorer(tokens, n, total, distinct, mass, start)
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = None
        for _, texts in text_steps(batches):
            trainer = trainer or Trainer(shared.value.model)
            classes, _, at, *_ = shared.value.classes(texts)
            trainer.train(classes, at)
        if trainer:
            parts = np.array_split(trainer.weighed(), SLICES, axis=1)
            task = pa.array([TaskContext.get().partitionId()] * SLICES, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(SLICES), pa.int32()), task, pa.array([x.tobytes() for x in parts])],
                ["slice", "task", "sums"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer()) for x in parts["sums"])
        return pa.table({"slice": parts["slice"][:1], "task": parts["task"][:1],
                         "sums": [total.tobytes()]})

    schema = "slice int, task int, sums binary"
    sums = docs.select("doc_id", "text").mapInArrow(run, schema)
    for level in range(LEVELS):
        # The last level has one task for each slice, whatever their number was.
        task = F.floor(F.col("task") / FAN).cast("int") if level < LEVELS - 1 else F.lit(0)
        sums = sums.withColumn("task", task).groupBy("slice", "task").applyInArrow(add, schema)
    if sums := sums.collect():
        scorer.model = averaged(start, np.concatenate(
            [np.frombuffer(row["sums"]).reshape(2, -1) for row in sorted(sums)], axis=1))
    return scorer


def score(docs: DataFrame, scorer: Scorer, counts: DataFrame) -> DataFrame:
    """Score all documents.

    ``score`` is the model's log10 probability of the text and its end, ``base_score`` that
    of single tokens by their counts plus one; ``n_known`` tokens occur in training texts.
    A null or empty text is its end alone, and very long texts are scored whole.  Rows with
    repeated or null ids are scored each by itself.  Only ``doc_id`` and ``text`` are read;
    an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_steps(batches):
            *numbers, rare = shared.value.score(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, numbers), pa.array(rare, pa.list_(pa.binary()))],
                ["doc_id", "n_tokens", "in_table", "base", "model", "rare"])

    parts = docs.select(docs["doc_id"], docs["text"]).mapInArrow(
        run, "doc_id bigint, n_tokens bigint, in_table bigint, base double, model double, "
             "rare array<binary>")
    parts = stored(parts.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = parts.select("row", F.explode("rare").alias("token")).join(
        counts.select("token", "n"), "token")
    rare = rare.groupBy("row").agg(F.count("*").alias("seen"),
                                   F.sum(F.log10(F.col("n") + 1)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id", held_out().alias("held_out"), "n_tokens",
        (F.col("in_table") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(scorer.total).cast("bigint").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"), (F.col("model") + more).alias("score"))


def score_all(docs: DataFrame) -> DataFrame:
    """Learn from the training documents and score all."""
    training = docs.where(~held_out())
    counts = stored(token_counts(training), "token-counts")
    return score(docs, learn(training, counts), counts)


def score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents of a folder."""
    return score_all(documents(spark, folder))
