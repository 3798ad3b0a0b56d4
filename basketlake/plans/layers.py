"""Lazy plans of the silver, gold and mart layers, composed from the operators.

Nothing here writes or collects: each function returns DataFrames whose plans start
at the raw tables (or at stored tables passed in), so the same code serves a
one-off query, a test, and the writing pipelines of :mod:`basketlake.plans.refresh`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.operators import conform, dedupe, marts, measures
from basketlake.operators.conform import DEFAULT_MAX_BROADCAST_ROWS


@dataclass
class Silver:
    """The silver layer: five deduplicated base tables and three joined tables."""

    departments: DataFrame
    aisles: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_lines: DataFrame
    products_enriched: DataFrame
    lines_enriched: DataFrame
    fact: DataFrame

    def base_tables(self) -> dict[str, DataFrame]:
        return {"departments": self.departments, "aisles": self.aisles,
                "products": self.products, "shop_orders": self.shop_orders,
                "order_lines": self.order_lines}


def silver(raw: dict[str, DataFrame], source: str = "bronze", ingested_at: Column | None = None,
           keep_line_reordered: bool = False,
           max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> Silver:
    """Deduplicate the raw tables, flag orders, and join the fact.

    The product side of the line join is broadcast when the raw catalogue's row
    count (an upper bound of the deduplicated catalogue) is within
    ``max_broadcast_rows``.
    """
    departments = dedupe.dedupe_table(raw["departments"], "departments")
    aisles = dedupe.dedupe_table(raw["aisles"], "aisles")
    products = dedupe.dedupe_products(raw["products"])
    orders = conform.order_flags(dedupe.dedupe_orders(raw["shop_orders"]))
    lines = dedupe.dedupe_order_lines(raw["order_lines"])
    # The raw row counts bound the deduplicated dimensions; one job counts all three.
    small = conform.within_bounds({n: raw[n] for n in ("aisles", "departments", "products")},
                                  max_broadcast_rows)
    products_enriched = conform.enrich_products(
        products, aisles, departments, (small["aisles"], small["departments"]))
    p = products_enriched
    if small["products"]:
        p = F.broadcast(p)
    lines_enriched = conform.enrich_lines(lines, p, broadcast_products=False)
    fact = conform.order_line_fact(lines, orders, source=source, ingested_at=ingested_at,
                                   keep_line_reordered=keep_line_reordered, products_enriched=p)
    return Silver(departments, aisles, products, orders, lines, products_enriched,
                  lines_enriched, fact)


@dataclass
class Gold:
    """The five gold aggregates."""

    product_popularity: DataFrame
    department_summary: DataFrame
    aisle_reorder: DataFrame
    order_time: DataFrame
    user_behaviour: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"product_popularity": self.product_popularity,
                "department_summary": self.department_summary,
                "aisle_reorder": self.aisle_reorder,
                "order_time": self.order_time,
                "user_behaviour": self.user_behaviour}


def gold(fact: DataFrame) -> Gold:
    return Gold(measures.product_popularity(fact), measures.department_summary(fact),
                measures.aisle_reorder(fact), measures.order_time(fact),
                measures.user_behaviour(fact))


@dataclass
class Marts:
    """The five marts."""

    product_mart: DataFrame
    department_mart: DataFrame
    aisle_mart: DataFrame
    time_mart: DataFrame
    user_mart: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"product_mart": self.product_mart, "department_mart": self.department_mart,
                "aisle_mart": self.aisle_mart, "time_mart": self.time_mart,
                "user_mart": self.user_mart}


def mart_layer(g: Gold | dict[str, DataFrame]) -> Marts:
    t = g.tables() if isinstance(g, Gold) else g
    return Marts(marts.product_mart(t["product_popularity"]),
                 marts.department_mart(t["department_summary"]),
                 marts.aisle_mart(t["aisle_reorder"]),
                 marts.time_mart(t["order_time"]),
                 marts.user_mart(t["user_behaviour"]))
