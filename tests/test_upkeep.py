"""Load drift, refresh changes, demand forecasts, metric anomalies and similar names."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from basketlake.operators import anomalies, demand, names


def test_two_weeks_give_a_forecast_for_the_third_only(spark):
    rows = [(1, dt.date(2026, 1, 5), 0, 6), (1, dt.date(2026, 1, 12), 1, 2), (1, dt.date(2026, 1, 19), 2, None)]
    got = demand.demand_forecast(spark.createDataFrame(
        rows, "product_id BIGINT, week DATE, place INT, lines BIGINT")).collect()
    assert [(r.week, r.lines, r.forecast) for r in got] == [(dt.date(2026, 1, 19), None, 2.0)]


def made_up_series(n: int) -> list[tuple]:
    """Invented samples: a noisy gauge with one spike, and a counter that restarts once."""
    rng = random.Random(5)
    start, rows, count = dt.datetime(2026, 1, 1), [], 0
    for i in range(n):
        ts = start + dt.timedelta(seconds=15 * i)
        count = 0 if i == 1_500 else count + rng.randrange(1, 9)
        rows += [("gauge", "j", None, [], ts, 500.0 if i == 1_700 else 100 + rng.random()),
                 ("counter", "j", None, [], ts, float(count))]
    return rows + [("gauge", "j", None, [], start, float("nan")), rows[0]]


def test_spikes_and_restarts_stand_out(spark):
    n = 2_400
    samples = spark.createDataFrame(
        made_up_series(n), "metric STRING, job STRING, instance STRING, "
        "labels ARRAY<STRUCT<name STRING, value STRING>>, ts TIMESTAMP, value DOUBLE")
    got = anomalies.metric_anomalies(samples).collect()
    assert len(got) == 2 * (n - 1)
    flagged = {(r.metric, (r.ts - dt.datetime(2026, 1, 1)).total_seconds() // 15) for r in got if r.is_anomaly}
    assert {("gauge", 1_700), ("gauge", 1_701), ("counter", 1_500)} <= flagged
    assert len(flagged) < 0.02 * len(got)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("share, fifth", [("0.2", 1), ("0.4", 2)])
def test_similar_names_equal_a_comparison_of_all_pairs(spark, share, fifth):
    rng = random.Random(11)
    listed = ["Café  Crème", " café crème ", "A", "a", "", "  ", None, "ab\t c", "AB C", "x" * 700, "x" * 560,
              "x" * 559, "0123456789", "01234567", "0123456x8y", "x12x45x78x", "abcde", "abcd", "bbcde"]
    for _ in range(60):
        word = [rng.choice("abé ") for _ in range(rng.randrange(1, 24))]
        listed.append("".join(word))
        for _ in range(rng.randrange(4)):
            word[rng.randrange(len(word))] = rng.choice("abc😀")
        listed.append("".join(word))
    rows = list(enumerate(listed))
    got = names.name_matches(spark.createDataFrame(rows, "product_id BIGINT, product_name STRING"), share)
    plain = [(i, " ".join(n.lower().split())) for i, n in rows if n and n.strip()]
    expected = [(i, j, d) for i, a in plain for j, b in plain
                if i < j and 5 * abs(len(a) - len(b)) <= fifth * max(len(a), len(b))
                and 5 * (d := edits(a, b)) <= fifth * max(len(a), len(b))]
    assert sorted(map(tuple, got.collect())) == sorted(expected) and expected
