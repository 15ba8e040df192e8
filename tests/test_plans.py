"""Physical plans: filters reach the scan, marts never read payloads, no Python in the marts,
top-k runs with a partial limit, and broadcasts only where bounded."""

from __future__ import annotations

import contextlib
import io

from eventlens.operators import marts
from eventlens.plans import analyses
from tests.conftest import data_dir


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_date_range_is_pushed_to_the_scan(spark):
    plan = formatted(analyses.daily_activity_range(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan
