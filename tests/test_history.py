"""Repeat purchases, products bought together, product versions and lost lines."""

from __future__ import annotations

import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketlake.operators import history
from basketlake.plans import basket_sql as bs
from basketlake.plans import history_jobs as hj
from tests.helpers import duck, rows_of, sql_rows
from tests.test_sql_agreement import RAW

PAIRS = {
    "department_share_by_day": (hj.department_share_by_day_job, bs.DEPARTMENT_SHARE_BY_DAY_SQL),
    "unmatched_order_lines": (hj.unmatched_order_lines_job, bs.UNMATCHED_ORDER_LINES_SQL),
    "product_history": (hj.product_history_job, bs.PRODUCT_HISTORY_SQL),
    "rebuy_intervals": (hj.rebuy_intervals_job, bs.REBUY_INTERVALS_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_matches_its_sql(spark, data_dir, name, tables):
    job, sql = PAIRS[name]
    folder = os.path.join(data_dir, tables)
    df = job(spark, folder)
    cols, expected = sql_rows(duck(folder, RAW), sql)
    assert df.columns == cols
    assert rows_of(df) == expected


def test_intervals_over_two_users(spark):
    """One user buys on days 0, 7 and 21, another on days 3 and 10."""
    orders = spark.createDataFrame(
        [(1, 1, 1, None), (2, 1, 2, 7.0), (3, 1, 3, 14.0), (4, 2, 1, 3.0), (5, 2, 2, 7.0)],
        "order_id BIGINT, user_id BIGINT, order_number INT, days_since_prior_order FLOAT")
    fact = orders.withColumns({"product_id": F.lit(9), "product_name": F.lit("Apple")})
    assert rows_of(history.rebuy_intervals(fact, orders)) == [
        (9, "Apple", 3, round(28 / 3, 9), 7.0)]


def _fact(spark, baskets):
    return spark.createDataFrame([(i, p) for i, b in enumerate(baskets) for p in b],
                                 "order_id BIGINT, product_id BIGINT")


def test_rules_of_four_baskets(spark):
    rules = history.basket_rules(_fact(spark, [{1, 2}, {1, 2}, {1}, {3}]), 0.5)
    assert rows_of(rules) == [("1", 2, 2, 0.5, round(2 / 3, 9), round(4 / 3, 9)),
                              ("2", 1, 2, 0.5, 1.0, round(4 / 3, 9))]


def test_rules_equal_counting_every_set(spark):
    baskets = [{p for p in range(2, 13) if (i * 7 + 3) % p < 2} | {100} for i in range(50)]
    expected = {}
    for size in range(2, 13):
        for items in combinations([*range(2, 13), 100], size):
            n = sum(set(items) <= b for b in baskets)
            if n >= 7:
                expected |= {(",".join(str(x) for x in items if x != p), p): n for p in items}
    # 0.14 * 50 is a little over 7 in binary arithmetic; the threshold is exact.
    got = history.basket_rules(_fact(spark, baskets), 0.14).collect()
    assert {(r.antecedent, r.consequent): r.orders for r in got} == expected


def test_frequent_sets_count_equal_baskets_and_skip_rare_products(spark):
    baskets = [{1, 2, 3}] * 5 + [{1, 2, 10 + i} for i in range(3)] + [{3}, set()]
    sets = history.frequent_sets(_fact(spark, baskets), 5)
    assert {frozenset(r["items"]): r.freq for r in sets.collect()} == {
        frozenset(s): n for s, n in [((1,), 8), ((2,), 8), ((3,), 6), ((1, 2), 8), ((1, 3), 5),
                                     ((2, 3), 5), ((1, 2, 3), 5)]}
    assert sets.count() == 7


def test_no_baskets_give_no_rules(spark):
    assert history.basket_rules(_fact(spark, [])).count() == 0


def test_forecast_beats_the_share_of_earlier_orders(spark, data_dir, scratch):
    from basketlake.sources.storage import Warehouse
    wh = Warehouse(spark, scratch)
    got = hj.next_basket_forecast_job(spark, os.path.join(data_dir, "sf0.001"), wh)
    lines = history.numbered_lines(wh.read("history/order_line_fact"))
    share = history.purchase_histories(lines, 1).select("user_id", "product_id", "share")
    error = got.join(share, ["user_id", "product_id"]).agg(
        F.avg((F.col("score") - F.col("bought").cast("int")) ** 2).alias("forecast"),
        F.avg((F.col("share") - F.col("bought").cast("int")) ** 2).alias("plain"),
        F.count(F.lit(1)).alias("n")).first()
    assert error.n == got.count() == share.count()
    assert error.forecast < error.plain
    assert wh.read("forecast/next_basket").where(~F.col("score").between(0, 1)).count() == 0


def test_histories_before_several_orders_at_once(spark):
    """A user with three orders buys product 5 in the first two, and product 6 in the last."""
    fact = spark.createDataFrame([(1, 7, 5, 1), (2, 7, 5, 2), (3, 7, 6, 3)],
                                 "order_id BIGINT, user_id BIGINT, product_id BIGINT, order_number INT")
    got = history.purchase_histories(history.numbered_lines(fact), 0, 1, 2)
    assert rows_of(got.select("target", "product_id", "order_id", "bought", "share")) == [
        (0, 5, 3, False, round(2 / 3, 9)), (0, 6, 3, False, round(1 / 3, 9)),
        (1, 5, 3, False, 1.0), (2, 5, 3, True, 1.0)]


def test_forecast_without_enough_orders(spark):
    fact = spark.createDataFrame([(1, 7, 5, 1), (2, 7, 5, 2), (3, 8, 5, 1)],
                                 "order_id BIGINT, user_id BIGINT, product_id BIGINT, order_number INT")
    held_out, coming = history.forecast_next_basket(fact)
    assert rows_of(held_out) == [(7, 5, 2, 1.0, True)]
    assert coming.count() == 2
