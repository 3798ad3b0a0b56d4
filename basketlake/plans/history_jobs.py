"""Jobs over a lakehouse folder on repeat purchases, product versions and lost lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlake.operators import dedupe, history
from basketlake.plans.basket_jobs import order_line_fact_job
from basketlake.plans.refresh import warehouse_for
from basketlake.sources.storage import Warehouse
from basketlake.sources.tables import read_raw, read_raw_tables


def department_share_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each department's share of order lines per weekday."""
    return history.department_share_by_day(order_line_fact_job(spark, folder))


def unmatched_order_lines_job(spark: SparkSession, folder: str, wh: Warehouse | None = None
                              ) -> DataFrame:
    """Write the order lines that the fact drops, each with its reason, and return them."""
    raw = read_raw_tables(spark, folder)
    wh = wh or warehouse_for(spark, folder)
    rows = history.unmatched_lines(
        dedupe.dedupe_order_lines(raw["order_lines"]), dedupe.dedupe_products(raw["products"]),
        raw["aisles"], raw["departments"], raw["shop_orders"])
    name = "quarantine/order_lines"
    return wh.read(name, wh.write(rows, name))


def product_history_job(spark: SparkSession, folder: str, wh: Warehouse | None = None
                        ) -> DataFrame:
    """Write every version of each catalogue product and return them."""
    wh = wh or warehouse_for(spark, folder)
    name = "history/products"
    return wh.read(name, wh.write(
        history.product_versions(read_raw(spark, folder, "products")), name))


def rebuy_intervals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days until the same user buys a product again, per product."""
    orders = dedupe.dedupe_orders(read_raw(spark, folder, "shop_orders"))
    return history.rebuy_intervals(order_line_fact_job(spark, folder), orders)


def stored_fact(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """The fact written once, for jobs that read it several times."""
    name = "history/order_line_fact"
    return wh.read(name, wh.write(order_line_fact_job(spark, folder).select(
        "order_id", "product_id", "user_id", "order_number"), name))


def basket_rules_job(spark: SparkSession, folder: str, min_support: float = 0.01,
                     wh: Warehouse | None = None) -> DataFrame:
    """Products bought together: every frequent set as rules."""
    fact = stored_fact(spark, folder, wh or warehouse_for(spark, folder))
    return history.basket_rules(fact, min_support)


def next_basket_forecast_job(spark: SparkSession, folder: str, wh: Warehouse | None = None
                             ) -> DataFrame:
    """Forecast each user's held-out last order; write the forecast of the order to come."""
    wh = wh or warehouse_for(spark, folder)
    name = "forecast/purchase_histories"
    held_out, coming = history.forecast_next_basket(
        stored_fact(spark, folder, wh), lambda df: wh.read(name, wh.write(df, name)))
    wh.write(coming, "forecast/next_basket")
    return held_out
