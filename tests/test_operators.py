"""Edge cases of the expressions and operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketlake.functions.expr import rounded_ratio, threshold_band, weekday_name
from basketlake.model import TRAFFIC_LABELS
from basketlake.operators import conform, quality
from basketlake.operators.quantiles import approx_quantiles, exact_quantiles, quantile_band
from basketlake.operators.ranking import rank_global, rank_within


def test_rounded_ratio_is_exact_half_up(spark):
    df = spark.createDataFrame([(23, 40, 2), (57, 800, 4), (1, 0, 2), (1, 8, 2)],
                               "n long, d long, p int")
    got = [r[0] for r in df.select(
        F.when(F.col("p") == 2, rounded_ratio("n", "d", 2))
        .otherwise(rounded_ratio("n", "d", 4))).collect()]
    assert got == [0.58, 0.0713, None, 0.13]


def test_weekday_name_outside_range_is_null(spark):
    df = spark.createDataFrame([(-1,), (7,), (None,), (0,), (6,)], "d int")
    assert [r[0] for r in df.select(weekday_name("d")).collect()] == [
        None, None, None, "Saturday", "Friday"]


def test_threshold_band(spark):
    df = spark.createDataFrame([(0.6,), (0.5999,), (0.4,), (0.3999,), (None,)], "r double")
    got = [r[0] for r in df.select(
        threshold_band("r", ((0.6, "High"), (0.4, "Medium")), "Low")).collect()]
    assert got == ["High", "Medium", "Medium", "Low", "Low"]


def test_quantile_band_cuts(spark):
    df = spark.createDataFrame([(10,), (20,), (30,), (40,)], "v long")
    cuts = exact_quantiles(df, "v")
    assert [r.cut for r in cuts.orderBy("probability").collect()] == [17.5, 25.0, 32.5]
    banded = quantile_band(df, "v", cuts, TRAFFIC_LABELS, "band").orderBy("v")
    assert [r.band for r in banded.collect()] == ["Low", "Moderate", "High", "Peak"]
    same = spark.createDataFrame([(5,), (5,), (5,)], "v long")
    out = quantile_band(same, "v", exact_quantiles(same, "v"), TRAFFIC_LABELS, "band")
    assert {r.band for r in out.collect()} == {"Peak"}


def test_approx_quantiles_stay_within_rank_error(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "v")
    got = {r.probability: r.cut for r in approx_quantiles(df, "v", (0.0, 0.25, 0.5, 1.0)).collect()}
    assert got[0.0] == 1 and got[1.0] == 1000
    assert 240 <= got[0.25] <= 261 and 490 <= got[0.5] <= 511


def test_rank_global_nulls_first_with_gaps(spark):
    df = spark.createDataFrame([(1, None), (2, 9.0), (3, 9.0), (4, 7.0)], "id int, m double")
    got = {r.id: r.rk for r in rank_global(df, "m", "rk").collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 4}
    within = {r.id: r.rk for r in rank_within(df.withColumn("g", F.lit(1)), ["g"], "m", "rk")
              .collect()}
    assert within == got


def test_flags_never_null(spark):
    df = spark.createDataFrame([(1, None, None), (2, 1, 1), (3, 2, 7)],
                               "order_id int, order_number int, order_dow int")
    got = {r.order_id: (r.is_first_order, r.is_weekend, r.is_reordered)
           for r in conform.order_flags(df).collect()}
    assert got == {1: (False, False, False), 2: (True, True, False), 3: (False, False, True)}


def test_key_profile_counts_keys_not_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,)], "k int")
    row = quality.key_profile(df, "t", ["k"]).collect()[0]
    assert (row.null_count, row.duplicate_keys) == (2, 2)
    assert [tuple(r) for r in quality.check_unique(df, "k").collect()] == [(1, 3)]


def test_each_check_catches_a_planted_row(spark):
    tm = spark.createDataFrame([(7, 1, 5), (3, 2, 4), (None, 1, 1)],
                               "order_dow int, hour_of_day int, total_orders long")
    assert quality.check_weekday_range(tm).count() == 1
    pm = spark.createDataFrame([(1, 1.5), (2, 0.5), (3, None)], "product_id int, reorder_rate double")
    assert quality.check_rate_range(pm).count() == 1
    dm = spark.createDataFrame([("a", 0), ("b", 3)], "department string, total_orders long")
    assert quality.check_orders_positive(dm).count() == 1
    um = spark.createDataFrame([(1, None), (2, "regular"), (3, "Regular")],
                               "user_id int, user_segment string")
    assert quality.check_segment_coverage(um).count() == 2
    ev = spark.createDataFrame([(1, "PRIOR"), (2, " prior"), (3, None), (4, "test")],
                               "order_id int, eval_set string")
    assert quality.check_accepted_values(ev, "eval_set", ["prior", "train", "test"]).count() == 2


def test_frame_operators(spark):
    from basketlake.operators.frames import attach_scalars, sample_n, top_k
    df = spark.createDataFrame([(i, i % 3) for i in range(10)], "id int, g int")
    totals = df.agg(F.sum("id").alias("total"), F.count(F.lit(1)).alias("rows"))
    out = attach_scalars(df, totals)
    assert {(r.total, r.rows) for r in out.collect()} == {(45, 10)}
    top = top_k(df, [F.col("g").desc(), F.col("id").asc()], 4).collect()
    assert [(r.id, r.position) for r in top] == [(2, 1), (5, 2), (8, 3), (1, 4)]
    a = {r.id for r in sample_n(df, 4, "id", seed=7).collect()}
    assert len(a) == 4 and a == {r.id for r in sample_n(df.repartition(5), 4, "id", seed=7).collect()}
    assert sample_n(df, 50, "id").count() == 10
