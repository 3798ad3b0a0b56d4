"""Vector codes against a comparison of every part with every entry."""

from __future__ import annotations

import hashlib

import numpy as np

from basketlake.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<double>, label int, code string"


def _expected(rows: list[tuple]) -> dict[int, tuple]:
    kept = sorted((i, v, label) for i, v, label, _ in rows
                  if v is not None and all(x is not None and np.isfinite(x) for x in v))
    x = np.floor(1024 * np.array([v for _, v, _ in kept])).astype(np.int64)
    x = x.reshape(len(x), 4, -1)
    books = x[:256].copy()

    def assign():
        away = ((x[:, None] - books[None]) ** 2).sum(axis=3)
        return away.argmin(axis=1), away.min(axis=1).sum(axis=1)

    for _ in range(4):
        codes, _ = assign()
        for part in range(4):
            for entry in set(codes[:, part].tolist()):
                own = x[codes[:, part] == entry, part]
                books[entry, part] = own.sum(axis=0) // len(own)
    codes, error = assign()
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel().tolist())).encode())
    labels = {}
    for (_, _, label), e in zip(kept, error.tolist()):
        labels[label] = labels.get(label, 0) + e
    return {i: (bytes(c.astype(np.uint8)).hex(), e, labels[label], digest.hexdigest())
            for (i, _, label), c, e in zip(kept, codes, error.tolist())}


def test_codes_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(60, 12))[rng.integers(0, 60, 2500)] + rng.normal(0, 0.1, (2500, 12))
    points[5:40] = points[5]
    rows = [(i * 3, v.tolist(), [0, 1, None][i % 3], "c") for i, v in enumerate(points)]
    rows += [(1, None, 1, "c"), (2, [None] + [0.0] * 11, 1, "c"), (4, [float("nan")] * 12, 1, "c"),
             (5, [float("-inf")] * 12, 1, "c"), (7, [0.0] * 12, 1, "c")]
    found = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert {r["vec_id"]: tuple(r)[1:] for r in found} == _expected(rows)
    assert len(found) == 2501


def test_few_short_repeated_and_no_vectors(spark):
    rows = [(1, [0.5, 0.25], 1, ""), (1, [0.5, 0.25], 1, ""), (2, [1.0] * 5, None, ""), (3, [], 2, "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = vector_codes.compress(vectors).collect()
    assert sorted(r["vec_id"] for r in found) == [1, 1, 2, 3]
    assert all(r["error"] == 0 for r in found)
    assert vector_codes.compress(vectors.limit(0)).count() == 0
