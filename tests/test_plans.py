"""Plan shapes that matter at scale."""

from __future__ import annotations

import os
import re

import pytest

from basketlake.plans import basket_jobs as bj


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_catalogue_joins_broadcast(spark, folder):
    plan = _plan(bj.order_line_fact_job(spark, folder))
    assert plan.count("BroadcastHashJoin") >= 3


@pytest.mark.parametrize("job", [
    bj.order_line_fact_job, bj.user_mart_job, bj.product_mart_job, bj.time_mart_job,
    bj.top_products_job])
def test_no_python_in_plans(spark, folder, job):
    plan = _plan(job(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                   "MapInPandas"):
        assert marker not in plan


@pytest.mark.parametrize("job", [bj.user_mart_job, bj.product_mart_job, bj.aisle_mart_job])
def test_single_partition_windows_only_see_value_counts(spark, folder, job):
    lines = _plan(job(spark, folder)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = next(s for s in lines[i + 1:] if s.strip(" :+-"))
            assert "HashAggregate" in below, below


def test_user_behaviour_reads_the_fact_once(spark, folder):
    plan = _plan(bj.user_behaviour_job(spark, folder))
    assert plan.count("FileScan parquet") == 5  # one scan per raw table


def test_lines_meet_their_orders_before_they_get_names(spark, folder):
    plan = bj.order_line_fact_job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert "(product_id" in joins[0] and "(order_id" in joins[1]


def test_lines_are_shuffled_once_for_their_latest_rows_and_their_orders(spark, folder):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(limit, "-1")
    try:
        plan = _plan(bj.order_line_fact_job(spark, folder))
    finally:
        spark.conf.unset(limit)
    dealt = re.findall(r"Exchange hashpartitioning\((order_id#\d+L?[^)]*)\)", plan)
    assert len(dealt) == 2 and not any("product_id" in keys for keys in dealt), dealt
