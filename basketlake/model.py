"""Table specifications of the basket data model.

The raw zone holds five business tables as they were landed: every row carries
``load_id`` (the weekly load that brought it) and ``loaded_at`` (when that load
ran).  Silver keeps one row per key, chosen by the latest-row rule below; gold
aggregates the order-line fact; marts add ranks and labels.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

RAW_TABLES = ("departments", "aisles", "products", "shop_orders", "order_lines")


@dataclass(frozen=True)
class RawTableSpec:
    """A landed business table: its key and the non-key columns, in column order.

    The non-key columns are also the tie-breakers of the latest-row rule: after
    ``loaded_at`` (latest first) and ``load_id`` (greatest first), the smallest
    value of each non-key column wins, in column order, with NULLs last.
    """

    name: str
    key: tuple[str, ...]
    columns: tuple[str, ...]
    ddl: str
    audit: tuple[str, ...] = ("load_id", "loaded_at")

    @property
    def tie_breakers(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.key)

    @property
    def all_columns(self) -> tuple[str, ...]:
        return self.columns + self.audit


RAW_SPECS: dict[str, RawTableSpec] = {
    "departments": RawTableSpec(
        "departments", ("department_id",), ("department_id", "department"),
        "department_id BIGINT, department STRING, load_id STRING, loaded_at TIMESTAMP",
    ),
    "aisles": RawTableSpec(
        "aisles", ("aisle_id",), ("aisle_id", "aisle"),
        "aisle_id BIGINT, aisle STRING, load_id STRING, loaded_at TIMESTAMP",
    ),
    "products": RawTableSpec(
        "products", ("product_id",),
        ("product_id", "product_name", "aisle_id", "department_id"),
        "product_id BIGINT, product_name STRING, aisle_id BIGINT, department_id BIGINT, "
        "load_id STRING, loaded_at TIMESTAMP",
    ),
    "shop_orders": RawTableSpec(
        "shop_orders", ("order_id",),
        ("order_id", "user_id", "eval_set", "order_number", "order_dow",
         "order_hour_of_day", "days_since_prior_order"),
        "order_id BIGINT, user_id BIGINT, eval_set STRING, order_number INT, order_dow INT, "
        "order_hour_of_day INT, days_since_prior_order FLOAT, load_id STRING, loaded_at TIMESTAMP",
    ),
    "order_lines": RawTableSpec(
        "order_lines", ("order_id", "product_id"),
        ("order_id", "product_id", "add_to_cart_order", "reordered"),
        "order_id BIGINT, product_id BIGINT, add_to_cart_order INT, reordered INT, "
        "load_id STRING, loaded_at TIMESTAMP",
    ),
}


def raw_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(RAW_SPECS[name].ddl)


# Declared schemas of the landed JSON Lines tables (the bronze layer types them).
DECLARED_JSON_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("eval_set", T.StringType()),
        T.StructField("order_number", T.IntegerType()),
        T.StructField("order_dow", T.IntegerType()),
        T.StructField("order_hour_of_day", T.IntegerType()),
        T.StructField("days_since_prior_order", T.FloatType()),
    ]),
    "order_lines": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("reordered", T.IntegerType()),
    ]),
}


@dataclass(frozen=True)
class GoldSpec:
    """A gold table: its query name, optional partition column and column order."""

    name: str
    partition_by: tuple[str, ...]
    ddl: str
    key: tuple[str, ...] = field(default_factory=tuple)


GOLD_SPECS: dict[str, GoldSpec] = {
    "product_popularity": GoldSpec(
        "product_popularity", ("department",),
        "product_id BIGINT, product_name STRING, department_id BIGINT, department STRING, "
        "times_ordered BIGINT, times_reordered BIGINT, reorder_rate DOUBLE",
        ("product_id",),
    ),
    "department_summary": GoldSpec(
        "department_summary", ("department",),
        "department STRING, department_id BIGINT, total_orders BIGINT, "
        "unique_products_ordered BIGINT, reorder_rate DOUBLE",
        ("department", "department_id"),
    ),
    "aisle_reorder": GoldSpec(
        "aisle_reorder", ("department",),
        "aisle_id BIGINT, aisle STRING, department STRING, total_orders BIGINT, "
        "total_reorders BIGINT, reorder_rate DOUBLE",
        ("aisle_id", "department"),
    ),
    "order_time": GoldSpec(
        "order_time", ("order_dow",),
        "order_dow INT, order_hour_of_day INT, total_orders BIGINT, avg_basket_size DOUBLE",
        ("order_dow", "order_hour_of_day"),
    ),
    "user_behaviour": GoldSpec(
        "user_behaviour", (),
        "user_id BIGINT, total_orders BIGINT, total_products_ordered BIGINT, "
        "avg_add_to_cart_position DOUBLE, max_days_since_prior_order DOUBLE, "
        "unique_products_count BIGINT, avg_basket_size DOUBLE, avg_days_between_orders DOUBLE",
        ("user_id",),
    ),
}


def gold_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(GOLD_SPECS[name].ddl)


# Labels and thresholds of the marts.
DEPARTMENT_BANDS = ((0.6, "High"), (0.4, "Medium"))
DEPARTMENT_BAND_DEFAULT = "Low"
USER_SEGMENTS = ((10, "High Value"), (5, "Regular"))
USER_SEGMENT_DEFAULT = "Occasional"
TRAFFIC_LABELS = ("Peak", "High", "Moderate", "Low")
# Day names by order_dow: day 0 is Saturday.
WEEKDAY_NAMES = ("Saturday", "Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday")
