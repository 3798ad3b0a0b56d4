"""Language identification by cross-parsing entropy.

Each language has a suffix automaton of some of its labelled text: it accepts exactly the
substrings of that text.  Another text is cut greedily into phrases, each the longest
match that the automaton allows.  Text in the same language shares long strings with it
and needs few phrases, so the language with the fewest phrases per letter wins.

The automata are learned from a bounded sample of labelled documents and are small enough
to send to every task.  There, all texts of a batch are parsed side by side: one step
reads one character of each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlake.llm.batches import documents, text_steps, where_text

#: Labelled text that each language's automaton is built from: passages spread over this
#: many documents with the smallest hashed ids, so that a shared opening can't fill it.
SAMPLE_DOCS = 60
PASSAGES = 5
PASSAGE_CHARS = 80
#: Languages that are learned at most: those with the most labelled documents.
MOST_LANGUAGES = 100
#: A language is told if it saves at least this share of the runner-up's phrases.
LEAST_SCORE = 0.05
#: Letters that automata tell apart; rarer ones count as one further letter.
ALPHABET = 62
#: Long texts are parsed in segments of this many characters, side by side.
SEGMENT = 512
UNKNOWN = "und"
PREDICTION = "doc_id bigint, lang_pred string, score double"


def letters(text: str) -> str:
    """Lower-case letters of a text, with one space for each run of anything else."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def suffix_automaton(codes: np.ndarray, symbols: int) -> np.ndarray:
    """Transitions ``[state, symbol]`` of the automaton of all substrings; 0 is no match.

    State 1 stands for the empty string.
    """
    following: list[dict[int, int]] = [{}, {}]
    suffix, length, last = [0, 0], [0, 0], 1
    for symbol in codes.tolist():
        state = len(following)
        following.append({})
        suffix.append(1)
        length.append(length[last] + 1)
        at = last
        while at and symbol not in following[at]:
            following[at][symbol] = state
            at = suffix[at]
        if at:
            target = following[at][symbol]
            if length[target] > length[at] + 1:
                copy = len(following)
                following.append(dict(following[target]))
                suffix.append(suffix[target])
                length.append(length[at] + 1)
                suffix[target] = suffix[state] = copy
                while at and following[at].get(symbol) == target:
                    following[at][symbol] = copy
                    at = suffix[at]
            else:
                suffix[state] = target
        last = state
    table = np.zeros((len(following), symbols), np.int32)
    for state, own in enumerate(following):
        table[state, list(own)] = list(own.values())
    return table


class CrossParser:
    """Counts the phrases that texts need against each language's automaton."""

    def __init__(self, samples: dict[str, str]):
        counts = pd.Series(list("".join(samples.values()))).value_counts(sort=False)
        known = sorted(counts.index, key=lambda c: (-counts[c], c))[:ALPHABET]
        self.codes = np.full(0x110000, ALPHABET, np.uint8)
        self.codes[[ord(c) for c in known]] = np.arange(len(known))
        self.languages = sorted(samples)
        self.tables = [suffix_automaton(self.encode(samples[x]), ALPHABET + 1)
                       for x in self.languages]

    def encode(self, text: str) -> np.ndarray:
        return self.codes[np.frombuffer(text.encode("utf-32-le"), np.uint32)]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per character: one row per text, one column per language."""
        sizes = np.array([len(x) for x in texts])
        codes = self.encode("".join(texts))
        parts = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(texts)), parts)
        place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.repeat(np.cumsum(sizes) - sizes, parts) + place * SEGMENT
        size = np.minimum(np.repeat(sizes, parts) - place * SEGMENT, SEGMENT)
        order = np.argsort(-size, kind="stable")
        owner, start, size = owner[order], start[order], size[order]
        # Segments that still have a character, at each step.
        active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
        found = np.zeros((len(texts), len(self.languages)))
        for k, table in enumerate(self.tables):
            flat, width = table.ravel(), table.shape[1]
            # State 0 has no way on, so the next character opens a phrase.
            state, count = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
            for step, n in enumerate(active.tolist()):
                symbol = codes[start[:n] + step]
                after = flat[state[:n] * width + symbol]
                stuck = np.flatnonzero(after == 0)
                # A new phrase begins here; a character that no text had is one by itself.
                count[stuck] += 1
                after[stuck] = flat[width + symbol[stuck]]
                state[:n] = after
            found[:, k] = np.bincount(owner, count, len(texts))
        return found / np.maximum(sizes, 1)[:, None]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and by how much fewer phrases it wins (0 to 1)."""
        plain = [letters(x or "") for x in texts]
        rate = self.phrases(plain)
        best = rate.argmin(axis=1)
        ranked = np.sort(rate, axis=1)
        second = ranked[:, 1] if len(self.languages) > 1 else np.ones(len(texts))
        empty = np.array([not x for x in plain], bool)
        score = np.where(empty, 0.0, 1 - ranked[:, 0] / np.maximum(second, 1e-12))
        names = [UNKNOWN if none else self.languages[i] for none, i in zip(empty, best)]
        return names, np.clip(score, 0, 1)


def labelled_samples(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> dict[str, str]:
    """Some text of each language, from at most ``sample_docs`` documents of it.

    Each gives ``PASSAGES`` passages, evenly spread over the whole text, or all of a short
    text.  The documents are those with the smallest hashes of their ids; each task passes on
    no more than ``sample_docs`` of a language.  Of more than ``MOST_LANGUAGES`` values of
    ``lang`` the rarest are not learned, so a value that is no language does little harm.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", "doc_id", "text")
    usual = labelled.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(
        MOST_LANGUAGES)
    apart = F.greatest(F.length("text") / PASSAGES, F.lit(PASSAGE_CHARS))
    passages = F.transform(F.sequence(F.lit(0), F.lit(PASSAGES - 1)), lambda i: F.substring(
        "text", F.floor(i * apart).cast("int") + 1, F.lit(PASSAGE_CHARS)))
    rows = labelled.select("lang", F.xxhash64("doc_id").alias("h"), passages.alias("sample"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("h", "sample"))
    rows = rows.withColumn("place", first).where(F.col("place") <= sample_docs)
    samples: dict[str, list[str]] = {}
    for row in rows.join(F.broadcast(usual), "lang", "left_semi").orderBy("lang", "place").collect():
        samples.setdefault(row["lang"], []).append(letters(" ".join(row["sample"])))
    return {lang: text for lang, own in samples.items() if (text := " ".join(filter(None, own)))}


def identify(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """Predict every document's language from its whole text alone.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the share of phrases that the winner
    saves against the runner-up.  A null text, or one without a letter, is ``und`` with
    score 0; so is every text if there are no samples.  Languages that tie are taken in
    alphabetical order.  Other columns of ``docs`` are neither read nor kept.
    """
    if not samples:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    parser = docs.sparkSession.sparkContext.broadcast(CrossParser(samples))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_steps(batches):
            names, score = parser.value.predict(texts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(docs["doc_id"], docs["text"]).mapInArrow(run, PREDICTION)


def keep_languages(docs: DataFrame, wanted: Sequence[str] | None = None,
                   least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` in one of the ``wanted`` languages, with all their columns.

    ``None`` stands for every language learned.  Texts that score below ``least_score`` go
    too, as their language can't be told: null and empty ones, and those that mix languages.
    The automata are learned from the labelled rows of ``docs``, unwanted languages included;
    without any, all rows with a letter stay.
    """
    samples = labelled_samples(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    parser = docs.sparkSession.sparkContext.broadcast(CrossParser(samples))
    stay = set(samples if wanted is None else wanted)

    def kept(texts: list[str | None]) -> np.ndarray:
        names, score = parser.value.predict(texts)
        return np.array([name in stay for name in names], bool) & (score >= least_score)

    return where_text(docs, kept)


def held_out(folds: int = 5) -> Column:
    """Whether a document is kept from training: the first of ``folds`` parts by checksum."""
    spot = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return F.coalesce(spot == 0, F.lit(False))


def identify_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, folder)
    found = identify(docs, labelled_samples(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
