"""Near-duplicate documents by SimHash and a self-join of binary tries.

A fingerprint bit is set if it is set in over half of the hashes of a text's shingles.
Texts whose fingerprints differ in at most ``max_bits`` bits are linked.

Equal fingerprints collapse first.  Two fingerprints within ``max_bits`` bits agree on at
least one of ``max_bits + 1`` blocks of bits, so each goes to one bucket per block, turned
so that the block leads.  A bucket is a binary trie below a common prefix.  Its self-join
walks pairs of nodes down together, adds up the bits in which they differ, and drops a
pair as soon as the budget is exceeded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm.batches import documents, stored, text_steps
from basketlake.llm.components import components, local_stars

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Node pairs that a step of the walk expands at once, and leaf pairs compared directly.
STEP_PAIRS = 200_000
LEAF_PAIRS = 16
#: Fingerprints that a task joins at once, unless a single bucket has more.
STEP_ROWS = 200_000


def fingerprints_of(texts: list[str | None], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprints of texts as big-endian 64-bit integers; 0 for a text without words."""
    digest, hashes, sizes = xxhash.xxh64_digest, [], []
    for text in texts:
        words = (text or "").encode().lower().split()
        if len(words) <= shingle_words:
            own = [digest(b" ".join(words), SEED)] if words else []
        else:
            shingles = zip(*(words[i:] for i in range(shingle_words)))
            own = [digest(b" ".join(x), SEED) for x in shingles]
        hashes += own
        sizes.append(len(own))
    sizes = np.array(sizes)
    set_bits = np.zeros((len(texts), 64), np.int64)
    if hashes:
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, 8), axis=1)
        starts = np.cumsum(sizes) - sizes
        set_bits[sizes > 0] = np.add.reduceat(bits, starts[sizes > 0], axis=0, dtype=np.int32)
    return np.packbits(2 * set_bits > sizes[:, None], axis=1).view(">i8").ravel()


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed integer) of every document.

    Words are runs without ASCII white space, with A-Z in lower case.  A text with fewer
    words than a shingle is one shingle; a null or empty text has fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_steps(batches):
            bits = fingerprints_of(texts, shingle_words).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "bits"])

    return docs.select(docs["doc_id"], docs["text"]).mapInArrow(run, "doc_id bigint, bits bigint")


def trie_links(bucket: np.ndarray, prints: np.ndarray, first_bit: int,
               max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints: a spanning star for each linked group.

    ``prints`` (unsigned) are sorted within the runs of equal ``bucket``, and agree within
    a run on the bits above ``first_bit``.
    """
    edges = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] - 1, append=bucket[-1:] + 1))
    low, high = edges[:-1], edges[1:]
    stack = [(first_bit, *(x[high - low > 1] for x in (low, high, low, high, 0 * low)))]
    found_a, found_b, held = [np.empty(0, int)], [np.empty(0, int)], 0
    while stack:
        bit, a, a_end, b, b_end, differ = stack.pop()
        if len(a) > STEP_PAIRS:
            for part in (slice(STEP_PAIRS), slice(STEP_PAIRS, None)):
                stack.append((bit, *(x[part] for x in (a, a_end, b, b_end, differ))))
            continue
        size = (a_end - a) * (b_end - b)
        small = (size <= LEAF_PAIRS) | (bit < 0)
        if small.any():
            n = size[small]
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            width = np.repeat((b_end - b)[small], n)
            x, y = np.repeat(a[small], n) + k // width, np.repeat(b[small], n) + k % width
            near = (x < y) & (np.bitwise_count(prints[x] ^ prints[y]) <= max_bits)
            found_a.append(x[near])
            found_b.append(y[near])
            held += near.sum()
            if held > 4 * len(prints) + STEP_PAIRS:
                stars = local_stars(np.concatenate(found_a), np.concatenate(found_b))
                found_a, found_b, held = [stars[0]], [stars[1]], len(stars[0])
            a, a_end, b, b_end, differ = (x[~small] for x in (a, a_end, b, b_end, differ))
        if not len(a):
            continue
        ones = np.concatenate([[0], np.cumsum(prints >> np.uint64(bit) & np.uint64(1))]).astype(int)
        a_mid, b_mid = a_end - ones[a_end] + ones[a], b_end - ones[b_end] + ones[b]
        other = a != b  # a node with itself needs its two halves compared only once
        children = [(a, a_mid, b, b_mid, differ), (a_mid, a_end, b_mid, b_end, differ),
                    (a, a_mid, b_mid, b_end, differ + 1),
                    tuple(x[other] for x in (a_mid, a_end, b, b_mid, differ + 1))]
        joined = [np.concatenate(x) for x in zip(*children)]
        alive = (joined[1] > joined[0]) & (joined[3] > joined[2]) & (joined[4] <= max_bits)
        alive &= (joined[0] != joined[2]) | (joined[1] - joined[0] > 1)
        stack.append((bit - 1, *(x[alive] for x in joined)))
    return local_stars(np.concatenate(found_a), np.concatenate(found_b))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all rows within ``max_bits`` bits of each other.

    ``prints`` has ``doc_id`` and ``bits``, each fingerprint once.  Within a bucket the
    links are reduced to stars, which keep every group connected.
    """
    blocks = max_bits + 1
    widths = [64 // blocks + (i < 64 % blocks) for i in range(blocks)]
    turned = []
    for i, width in enumerate(widths):
        by = sum(widths[:i])
        bits = F.col("bits")
        if by:
            bits = F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by))
        turned.append(F.struct(
            (F.shiftrightunsigned(bits, 64 - width) * blocks + i).alias("bucket"),
            bits.alias("bits")))
    rows = prints.select("doc_id", F.explode(F.array(*turned)).alias("t")).select(
        "t.bucket", "t.bits", "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            order = np.lexsort((rows[1].view(np.uint64), rows[0]))
            bucket, bits, ids = rows[:, order]
            a, b = trie_links(bucket, bits.view(np.uint64), 63 - min(widths), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

        for batch in batches:
            held.append(np.stack([x.to_numpy() for x in batch.columns]))
            if sum(x.shape[1] for x in held) >= STEP_ROWS:
                rows = np.concatenate(held, axis=1)
                # The last bucket may go on in the next batch.
                whole = np.searchsorted(rows[0], rows[0, -1])
                yield links(rows[:, :whole])
                held = [rows[:, whole:]]
        if held:
            yield links(np.concatenate(held, axis=1))

    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and group.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the
    document's own included.  Null, empty and wordless texts share fingerprint 0 and are
    linked like any others.  Other columns of ``docs`` are not kept.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    # The smallest document stands for all that share its fingerprint.
    each = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "distinct-prints")
    linked = components(near_links(each, max_bits))
    groups = each.join(linked, each["doc_id"] == linked["node"], "left").select(
        "bits", F.coalesce("component_id", "doc_id").alias("component_id"))
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all documents."""
    return near_duplicates(documents(spark, folder))
