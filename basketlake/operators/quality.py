"""Data-quality checks and the rule suite of a refresh.

A check returns the offending rows and passes when it returns none.  The suite
evaluates every rule of a table in one aggregation pass (one job per table rather
than one per column), and reports ``(table_name, column_name, rule, failures,
passed)`` per rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.model import TRAFFIC_LABELS, WEEKDAY_NAMES


# --- row checks ----------------------------------------------------------------------

def check_not_null(df: DataFrame, column: str, key: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``column`` is NULL, with the key columns and the checked column."""
    cols = list(dict.fromkeys([*key, column]))
    return df.where(F.col(column).isNull()).select(*cols)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` occurring more than once, with its count."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str],
                          key: Sequence[str] = ()) -> DataFrame:
    """Rows whose non-NULL ``column`` value is outside ``values`` (exact comparison)."""
    cols = list(dict.fromkeys([*key, column]))
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values)).select(*cols)


def check_weekday_range(time_mart: DataFrame) -> DataFrame:
    """Time-mart slots whose weekday lies outside 0..6 (NULL weekdays are not returned)."""
    return (time_mart.where(~F.col("order_dow").between(0, 6))
            .select("order_dow", "hour_of_day", "total_orders"))


def check_rate_range(product_mart: DataFrame) -> DataFrame:
    """Products whose reorder rate lies outside 0..1 (NULL rates are not returned)."""
    return (product_mart.where(~F.col("reorder_rate").between(0, 1))
            .select("product_id", "reorder_rate"))


def check_orders_positive(department_mart: DataFrame) -> DataFrame:
    """Department rows whose total orders are zero or less."""
    return (department_mart.where(F.col("total_orders") <= 0)
            .select("department", "total_orders"))


def check_segment_coverage(user_mart: DataFrame,
                           segments: Sequence[str] = ("High Value", "Regular", "Occasional")
                           ) -> DataFrame:
    """Users whose segment is NULL or not one of the known segments."""
    known = F.coalesce(F.col("user_segment").isin(*segments), F.lit(False))
    return user_mart.where(~known).select("user_id", "user_segment")


def aisle_department_spread(fact: DataFrame) -> DataFrame:
    """Each department of an aisle whose fact lines sit in more than one department.

    Such an aisle gives one aisle-aggregate row per department, which is what makes
    the aisle id repeat there.  The window holds one aisle's departments, a handful
    of rows.
    """
    per_dept = fact.groupBy("aisle_id", "department").agg(F.count(F.lit(1)).alias("lines"))
    spread = F.count(F.lit(1)).over(Window.partitionBy("aisle_id"))
    return (per_dept.withColumn("departments", spread)
            .where(F.col("departments") > 1)
            .select("aisle_id", "department", "lines", "departments"))


# --- key profile ---------------------------------------------------------------------

def key_profile(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """NULL count per key column and the number of key values occurring twice or more.

    NULL is a key value and equals itself.  Keys are counted, not surplus rows.
    """
    nulls = df.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in key])
    dup = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
           .agg(F.count_if(F.col("_n") > 1).alias("duplicate_keys")))
    stacked = nulls.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("key_column"), F.col(k).cast("long").alias("null_count"))
        for k in key])).alias("_k")).select("_k.*")
    dup_keys = dup.scalar()
    return stacked.select(F.lit(table_name).alias("table_name"), "key_column", "null_count",
                          dup_keys.cast("long").alias("duplicate_keys"))


# --- rule suite ----------------------------------------------------------------------

@dataclass(frozen=True)
class Rule:
    """A column rule (not_null, unique, accepted_values) or a named row check (assertion)."""

    table: str
    column: str | None
    rule: str
    values: tuple[str, ...] = ()


def _column_rules() -> list[Rule]:
    rules: list[Rule] = []

    def add(table: str, not_null: Sequence[str] = (), unique: Sequence[str] = (),
            accepted: Sequence[tuple[str, Sequence[str]]] = ()) -> None:
        rules.extend(Rule(table, c, "not_null") for c in not_null)
        rules.extend(Rule(table, c, "unique") for c in unique)
        rules.extend(Rule(table, c, "accepted_values", tuple(v)) for c, v in accepted)

    # Staged gold copies.
    add("aisle_reorder", ["aisle_id", "aisle"], ["aisle_id"])
    add("department_summary", ["department_id", "department"], ["department_id"])
    add("order_time", ["order_hour_of_day", "order_dow"])
    add("product_popularity", ["product_id", "product_name"], ["product_id"])
    add("user_behaviour", ["user_id"], ["user_id"])
    # Marts.
    add("product_mart", ["product_id", "product_name", "department", "times_ordered",
                         "reorder_rate", "rank_in_department"], ["product_id"])
    add("department_mart", ["department", "total_orders", "reorder_performance"], ["department"],
        [("reorder_performance", ("High", "Medium", "Low"))])
    add("time_mart", ["order_dow", "hour_of_day", "traffic_category", "day_of_week"], [],
        [("traffic_category", TRAFFIC_LABELS), ("day_of_week", WEEKDAY_NAMES)])
    add("aisle_mart", ["aisle", "reorder_rate", "reorder_rank"])
    add("user_mart", ["user_id", "user_segment", "avg_basket_size"], ["user_id"],
        [("user_segment", ("High Value", "Regular", "Occasional"))])
    return rules


ASSERTIONS = {
    "check_weekday_range": ("time_mart", check_weekday_range),
    "check_rate_range": ("product_mart", check_rate_range),
    "check_orders_positive": ("department_mart", check_orders_positive),
    "check_segment_coverage": ("user_mart", check_segment_coverage),
}

RULES: tuple[Rule, ...] = tuple(_column_rules()) + tuple(
    Rule(table, None, name) for name, (table, _) in ASSERTIONS.items())


def _row_rule_failures(rule: Rule) -> Column:
    c = F.col(rule.column)
    if rule.rule == "not_null":
        return F.count_if(c.isNull())
    return F.count_if(c.isNotNull() & ~c.isin(*rule.values))


def run_rules(tables: dict[str, DataFrame], rules: Sequence[Rule] = RULES) -> DataFrame:
    """Evaluate the rules; one row per rule with its failures and whether it passed.

    Row rules of a table share one aggregate; each unique rule is a grouped count of
    repeated values; each assertion counts the rows its check returns.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)
    for table, table_rules in by_table.items():
        df = tables[table]
        row_rules = [r for r in table_rules if r.rule in ("not_null", "accepted_values")]
        if row_rules:
            agg = df.agg(*[_row_rule_failures(r).alias(f"_r{i}") for i, r in enumerate(row_rules)])
            parts.append(agg.select(F.explode(F.array(*[
                F.struct(F.lit(r.column).alias("column_name"), F.lit(r.rule).alias("rule"),
                         F.col(f"_r{i}").cast("long").alias("failures"))
                for i, r in enumerate(row_rules)])).alias("_x"))
                .select(F.lit(table).alias("table_name"), "_x.*"))
        for r in table_rules:
            if r.rule == "unique":
                n = check_unique(df, r.column).agg(F.count(F.lit(1)).alias("failures"))
            elif r.column is None:
                n = ASSERTIONS[r.rule][1](df).agg(F.count(F.lit(1)).alias("failures"))
            else:
                continue
            parts.append(n.select(F.lit(table).alias("table_name"),
                                  F.lit(r.column).cast("string").alias("column_name"),
                                  F.lit("assertion" if r.column is None else r.rule).alias("rule"),
                                  F.col("failures").cast("long").alias("failures")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)
