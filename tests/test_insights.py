"""Past catalogues, rollups, reach, recommendations, sequences and outages."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from basketlake.operators import outages, recommend
from basketlake.sources.storage import Warehouse


def test_recommendations_follow_taste(spark):
    """Made-up users who buy either even or odd products, each a few of them."""
    rows = [(u * 10 + o, u, p, o) for u in range(200) for o in range(1, 5) for p in range(40)
            if p % 2 == u % 2 and (u * 7 + p * 3 + o * 5) % 11 < 3]
    fact = spark.createDataFrame(rows, "order_id BIGINT, user_id BIGINT, product_id BIGINT, order_number INT")
    held_out, coming = recommend.recommend_new_products(fact, k=3)
    top = coming.where("rank = 1").collect()
    assert len(top) > 100 and sum(r.product_id % 2 == r.user_id % 2 for r in top) > 0.9 * len(top)
    none = recommend.recommend_new_products(fact.where("false"))
    assert none[0].columns == held_out.columns and none[0].count() == none[1].count() == 0


def test_recommendations_read_stored_purchases_only(spark, scratch):
    """Made-up orders; the fact's files are gone once the purchases are stored."""
    rows = [(u * 10 + o, u, (u + o * p) % 9, o) for u in range(30) for o in range(1, 5) for p in range(1, 4)]
    spark.createDataFrame(rows, "order_id BIGINT, user_id BIGINT, product_id BIGINT, order_number INT"
                          ).dropDuplicates().write.parquet(f"{scratch}/fact")
    wh = Warehouse(spark, scratch)

    def store(bought):
        stored = wh.read("purchases", wh.write(bought, "purchases"))
        os.rename(f"{scratch}/fact", f"{scratch}/elsewhere")
        return stored

    held_out, coming = recommend.recommend_new_products(
        spark.read.parquet(f"{scratch}/fact"), k=2, store=store)
    assert held_out.count() > 0 and coming.count() > 0


def test_a_late_sample_splits_a_silent_span(spark):
    start = dt.datetime(2026, 1, 1, 23, 58)

    def samples(*rows):
        return spark.createDataFrame(
            [("ready", "m", "a", [], start + dt.timedelta(seconds=s), float(v)) for s, v in rows],
            "metric STRING, job STRING, instance STRING, labels ARRAY<STRUCT<name: STRING, value: STRING>>, "
            "ts TIMESTAMP, value DOUBLE")

    def spans(df):
        return sorted((r.reason, (r.started_at - start).seconds, r.ended_at and (r.ended_at - start).seconds)
                      for r in outages.metric_outages(df).collect())

    # The day ends after 120 seconds; the bad run goes on over midnight.
    rows = [(0, 1), (100, 0), (400, 0), (410, 1), (420, 0)]
    assert spans(samples(*rows)) == [("silent", 0, 100), ("silent", 100, 400), ("unhealthy", 100, 410),
                                     ("unhealthy", 420, None)]
    assert spans(samples(*rows, (50, 1), (250, 1))) == [
        ("silent", 100, 250), ("silent", 250, 400), ("unhealthy", 100, 250), ("unhealthy", 400, 410),
        ("unhealthy", 420, None)]
