"""Spelling variants against edit distances of all pairs; the words are made up."""

from __future__ import annotations

import random
from collections import Counter

from basketlake.llm import spelling


def _one_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1:] == b for i in range(len(a))) if len(a) == len(b) + 1 else False


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if v != w and _one_apart(v, w)] for w in counts}
    form = {}
    for w, own in near.items():
        top = min(own, key=lambda v: (-counts[v], v), default=None)
        form[w] = top if top and counts[top] >= 10 * counts[w] else None
    found = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        found[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return found


def test_variants_equal_all_pairs(spark):
    rng = random.Random(1)
    words = {"aaaaaaa": 900, "aaaaaaaa": 40, "aaaaaaab": 3, "aaaaaaaaa": 3, "été" * 3: 30, "ete" * 3: 2,
             "x" * 3000: 2, "x" * 2999: 50, "seldom1": 1, "short": 50}
    for _ in range(25):
        word = "".join(rng.choices("abé", k=rng.randint(7, 9)))
        words[word] = rng.choice([2, 30, 400])
        for _ in range(12):
            at = rng.randrange(len(word))
            words.setdefault(word[:at] + rng.choice(["", "a", "b" + word[at], "é"]) + word[at + 1:],
                             rng.choice([2, 3, 3, 30]))
    rows = [(w, "n", 1) for w, n in words.items() for _ in range(n)] + [(None, None, None)] * 3
    found = spelling.group_variants(
        spark.createDataFrame(rows, "word string, form string, place int").repartition(5))
    counts = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    wanted = _expected(counts)
    assert {r["word"]: tuple(r)[1:] for r in found.collect()} == wanted
    assert max(x[3] for x in wanted.values()) > 5 and any(x[0] != x[1] for x in wanted.values() if x[0])


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Ab1cÉ d_e longerÀword", "w"), (2, None, "w"), (3, "", "w"), (None, "X", "w")],
                                 "doc_id bigint, text string, word string")
    found = Counter(tuple(r) for r in spelling.occurrences(docs, 1).collect())
    assert found == Counter([(1, "ab"), (1, "cÉ"), (1, "d"), (1, "e"), (1, "longerÀword"), (None, "x")])
    assert [r["word"] for r in spelling.occurrences(docs).collect()] == ["longerÀword"]
    assert spelling.group_variants(spelling.occurrences(docs.limit(0))).count() == 0
