"""Source mixes against a plain water-filling; sources and texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from basketlake.llm import mixing


def _targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    weight = {s: weights[i % len(weights)] for i, s in enumerate(
        sorted(sizes, key=lambda s: (s is None, s or "")))}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(w for s, w in weight.items() if s not in full)
        found = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in sizes}
        over = {s for s in sizes if s not in full and found[s] > most * sizes[s]}
        if not over:
            return found
        full |= over


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(3), []
    for i in range(3000):
        source = rng.choice(["big"] * 20 + ["b", "Z", "é", "", None, "tiny"])
        size = 1 if source == "tiny" else rng.choice([0, 3, 10, 40, 400])
        rows.append((i, "\t".join(["w x"] * size) + "\n", source, i))
    rows += [(5000, None, "only null", 1), (5001, "a b", None, 1), (5001, "a b", None, 1),
             (None, "a b c", "b", 1), (6000, "long " * 30_000, "é", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")


def test_sources_come_near_their_water_filled_targets(docs):
    rows = mixing.mix(docs.repartition(7)).collect()
    assert len(rows) == docs.count()
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = (r["target"], r["source_size"])
        assert 0 <= r["taken"] <= 3 * r["size"]
    wanted = _targets(sizes)
    assert any(wanted[s] == 3 * sizes[s] > 0 for s in sizes)
    for s, (goal, size) in target.items():
        assert goal == pytest.approx(wanted[s]) and size == sizes[s]
        assert abs(taken[s] - goal) <= 3
    assert sorted(map(tuple, mixing.mix(docs).collect()), key=repr) == sorted(map(tuple, rows), key=repr)


def test_another_seed_samples_other_documents(docs):
    one, two = ({r["doc_id"]: r["taken"] for r in mixing.mix(docs, seed=s).collect()} for s in (1, 2))
    assert one != two


def test_no_documents_or_no_words(docs):
    assert mixing.mix(docs.limit(0)).count() == 0
    assert [r["taken"] for r in mixing.mix(docs.where("doc_id = 5000")).collect()] == [0]
