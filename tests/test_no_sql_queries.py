"""Queries with no SQL restatement, checked by their defining properties or brute force."""

from __future__ import annotations

import json
import math
import os
import re
from basketlake.plans import basket_jobs as bj


def _exact(values, p):
    v = sorted(values)
    h = (len(v) - 1) * p
    lo, hi = math.floor(h), math.ceil(h)
    return v[lo] + (v[hi] - v[lo]) * (h - lo)


def test_approx_slot_quantiles_stay_within_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    totals = [r.total_orders for r in bj.order_time_job(spark, folder).collect()]
    e = 0.01
    for r in bj.approx_slot_quantiles_job(spark, folder).collect():
        assert r.cut in totals
        assert _exact(totals, max(0.0, r.probability - e)) <= r.cut <= \
            _exact(totals, min(1.0, r.probability + e))


def test_user_sample_is_repeatable_and_whole(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    users = bj.user_mart_job(spark, folder).count()
    a = {r.user_id for r in bj.user_sample_job(spark, folder, n=40, seed=1).collect()}
    b = {r.user_id for r in bj.user_sample_job(spark, folder, n=40, seed=1).collect()}
    c = {r.user_id for r in bj.user_sample_job(spark, folder, n=40, seed=2).collect()}
    assert a == b and a != c and len(a) == min(40, users)
    assert bj.user_sample_job(spark, folder).count() == min(5000, users)


def _fits(kind: str, v) -> bool:
    if kind == "string":
        return isinstance(v, str)
    if kind in ("int", "bigint"):
        bits = 31 if kind == "int" else 63
        return isinstance(v, int) and not isinstance(v, bool) and -2**bits <= v < 2**bits
    return isinstance(v, (int, float)) and not isinstance(v, bool)
