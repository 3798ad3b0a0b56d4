"""Column expressions shared by the layers: exact rounding, bands, names, display text.

Every function returns a ``Column`` built from Spark's own expressions, so it stays
inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlake.model import WEEKDAY_NAMES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half up to ``places`` decimals, NULL when ``den`` is 0 or NULL.

    Both inputs are non-negative integers (counts).  The ratio is rounded in integer
    arithmetic, ``(2*num*p + den) div (2*den) / p`` with ``p = 10**places``, so the
    result is the exact ratio rounded half up, with no binary floating-point
    error in the last place (23/40 gives 0.58, not 0.57).
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    p = 10 ** places
    scaled = F.call_function("div", n * (2 * p) + d, d * 2)
    return F.when(d > 0, scaled.cast("double") / F.lit(float(p)))


def rounded_mean(total: Column | str, count: Column | str, places: int) -> Column:
    """Mean ``total / count`` rounded half up to ``places`` decimals; NULL when count is 0.

    Sums of whole, non-negative numbers use the exact integer form of
    :func:`rounded_ratio`; any other sum falls back to ``round(total / count)``.
    """
    t = _col(total)
    c = _col(count)
    exact = (t >= 0) & (t == F.floor(t))
    return (
        F.when(c > 0, F.when(exact, rounded_ratio(t, c, places))
               .otherwise(F.round(t.cast("double") / c, places)))
    )


def threshold_band(value: Column | str, bands: Sequence[tuple[float, str]], default: str) -> Column:
    """Label of the first band whose inclusive lower bound ``value`` reaches.

    ``bands`` are ``(lower_bound, label)`` pairs checked in order; a NULL value, or one
    below every bound, takes ``default``.
    """
    v = _col(value)
    expr = None
    for bound, label in bands:
        expr = F.when(v >= bound, label) if expr is None else expr.when(v >= bound, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def weekday_name(dow: Column | str) -> Column:
    """Day name of ``order_dow`` (0 is Saturday ... 6 is Friday); NULL outside 0..6."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    d = _col(dow)
    return F.when(d.between(0, 6), F.element_at(names, d + 1))


def flag(cond: Column) -> Column:
    """A predicate as a flag that is never NULL: NULL counts as false."""
    return F.coalesce(cond, F.lit(False))


def flag_to_int(flag_col: Column | str) -> Column:
    """Boolean as 0/1 so that it can be summed."""
    return _col(flag_col).cast("int")


def percent_text(rate: Column | str, places: int = 2) -> Column:
    """A 0..1 rate as a percentage with ``places`` decimals, e.g. ``59.88%``."""
    r = _col(rate)
    return F.when(r.isNotNull(), F.concat(F.format_number(r * 100, places), F.lit("%")))


def thousands_text(value: Column | str, places: int = 0) -> Column:
    """A number with comma thousands separators, e.g. ``1,234,567``."""
    v = _col(value)
    return F.when(v.isNotNull(), F.format_number(v, places))


def latest_first(tie_breakers: Iterable[str]) -> list[Column]:
    """Ordering of the latest-row rule: newest load first, then the smallest values.

    ``loaded_at`` descending, then ``load_id`` descending, then each tie-breaker
    ascending with NULLs last.  Strings compare by code point.
    """
    return [F.col("loaded_at").desc(), F.col("load_id").desc()] + [
        F.col(c).asc_nulls_last() for c in tie_breakers
    ]
