"""Star growth against reference SQL and actor sessions against a brute-force split."""

from __future__ import annotations

from datetime import timedelta

from eventlens.operators import sessions
from eventlens.operators.staging import stage_events
from eventlens.plans import analyses
from eventlens.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck_rows, spark_rows


def test_star_growth_matches_sql(spark, duck_factory):
    tables = data_dir("sf0.01")
    actual = spark_rows(analyses.repo_star_growth(spark, tables))
    expected = duck_rows(duck_factory(tables), sessions.REPO_STAR_GROWTH_SQL)
    assert_same_rows(actual, expected)


def _brute_sessions(rows, gap):
    by_actor = {}
    for login, ts in rows:
        by_actor.setdefault(login, []).append(ts)
    out = []
    for login, times in by_actor.items():
        times.sort()
        start = prev = times[0]
        count = 1
        for ts in times[1:]:
            if ts - prev > gap:
                out.append((login, start, prev, count))
                start, count = ts, 0
            count += 1
            prev = ts
        out.append((login, start, prev, count))
    return out


def test_sessions_match_brute_force(spark):
    tables = data_dir("sf0.01")
    got = analyses.actor_sessions(spark, tables).select(
        "actor_login", "session_start", "session_end", "events"
    )
    staged = stage_events(read_table(spark, tables, "events_raw"))
    rows = [
        (r[0], r[1])
        for r in spark_rows(staged.where("actor_login IS NOT NULL").select("actor_login", "created_at"))
    ]
    assert_same_rows(spark_rows(got), _brute_sessions(rows, timedelta(minutes=30)))
