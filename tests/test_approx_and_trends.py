"""Approximate analyses within their stated bounds, fork roots against a brute-force walk, and
the forecast and anomaly flags on series with known answers."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from eventlens.operators import forks, marts, trends
from eventlens.operators.staging import stage_events
from eventlens.plans import analyses
from eventlens.session import configure, new_work_dir
from eventlens.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.1")


@pytest.fixture(scope="module")
def staged_rows(spark, tables):
    staged = stage_events(read_table(spark, tables, "events_raw"), ("payload",))
    return staged.toPandas()


def test_approx_daily_within_five_percent(spark, tables):
    approx_rows = {r["event_date"]: r for r in analyses.approx_daily_unique_actors(spark, tables).collect()}
    exact = marts.daily_activity(stage_events(read_table(spark, tables, "events_raw"))).collect()
    assert len(approx_rows) == len(exact)
    for row in exact:
        a = approx_rows[row["event_date"]]
        assert a["total_events"] == row["total_events"]
        assert abs(a["approx_actors"] - row["unique_actors"]) <= 0.05 * row["unique_actors"]
        assert abs(a["approx_repos"] - row["unique_repos"]) <= 0.05 * row["unique_repos"]


def test_approx_type_reach_within_five_percent(spark, tables, staged_rows):
    got = {r["event_type"]: r for r in analyses.approx_type_reach(spark, tables).collect()}
    for kind, group in staged_rows.groupby("event_type"):
        actors = group["actor_login"].dropna().nunique()
        repos = group["repo_name"].dropna().nunique()
        assert got[kind]["event_count"] == len(group)
        assert abs(got[kind]["approx_actors"] - actors) <= 0.05 * actors
        assert abs(got[kind]["approx_repos"] - repos) <= 0.05 * repos


def test_heavy_repos_bounds(spark, tables, staged_rows):
    got = {r["repo_name"]: r["approx_events"] for r in analyses.approx_heavy_repos(spark, tables).collect()}
    n = len(staged_rows)
    counts = staged_rows["repo_name"].dropna().value_counts()
    for repo, c in counts.items():
        if c >= 0.01 * n:
            assert repo in got
            assert abs(got[repo] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert repo not in got


def test_quantiles_rank_within_one_percent(spark, tables, staged_rows):
    got = {r["event_date"]: r for r in analyses.actor_events_quantiles_daily(spark, tables).collect()}
    with_login = staged_rows.dropna(subset=["actor_login"])
    for day, group in with_login.groupby("event_date"):
        x = np.sort(group.groupby("actor_login").size().to_numpy())
        row = got[day]
        assert row["actors"] == len(x)
        assert row["max_events"] == x[-1]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = row[name]
            lo = np.searchsorted(x, value, side="left") + 1
            hi = np.searchsorted(x, value, side="right")
            target = q * len(x)
            assert lo - 0.01 * len(x) - 1 <= target <= hi + 0.01 * len(x) + 1, (day, name)


def test_sampled_shares_repeatable(spark, tables):
    first = sorted(analyses.sampled_type_shares(spark, tables).collect())
    second = sorted(analyses.sampled_type_shares(spark, tables).collect())
    assert first == second
    assert abs(sum(r["est_share"] for r in first) - 1.0) < 1e-9


def _walk(edges):
    parent = {}
    for p, c in edges:
        parent[c] = min(p, parent.get(c, p))
    nodes = {x for e in edges for x in e}
    out = {}
    for node in nodes:
        seen, path, x = {}, [], node
        while x in parent and x not in seen:
            seen[x] = len(path)
            path.append(x)
            x = parent[x]
        if x in seen:
            cycle = path[seen[x]:]
            out[node] = (min(cycle), None)
        else:
            out[node] = (x, len(path))
    return out


def test_fork_roots_match_walk(spark, tables, staged_rows):
    configure(spark)
    new_work_dir(spark, "test-forks")
    got = {r["repo_id"]: (r["root_id"], r["depth"]) for r in analyses.fork_network_roots(spark, tables).collect()}
    edges = {
        (r["parent"], r["child"])
        for r in forks.fork_edges(stage_events(read_table(spark, tables, "events_raw"), ("payload",))).collect()
    }
    assert got == _walk(edges)


def test_fork_roots_with_cycles(spark):
    configure(spark)
    new_work_dir(spark, "test-forks")
    # Made-up fork edges: a chain, a two-parent child, a cycle with a tail, and a self-loop.
    edges = [(1, 2), (2, 3), (3, 4), (9, 4), (10, 11), (11, 12), (12, 10), (12, 13), (13, 14), (20, 20)]
    df = spark.createDataFrame(edges, "parent bigint, child bigint")
    got = {r["repo_id"]: (r["root_id"], r["depth"]) for r in forks.fork_roots(df).collect()}
    assert got == _walk(edges)
    assert got[4] == (1, 3) and got[14] == (10, None) and got[20] == (20, None)


def test_forecast_recovers_a_linear_weekly_series(spark):
    start = date(2026, 1, 5)
    weekly = [0, 5, 5, 5, 5, -10, -10]
    rows = [(start + timedelta(days=i), 100 + 2 * i + weekly[i % 7]) for i in range(56)]
    daily = spark.createDataFrame(rows, "event_date date, total_events bigint")
    out = trends.volume_forecast(daily, horizon=14).collect()
    assert len(out) == 14
    for r in out:
        i = (r["forecast_date"] - start).days
        assert r["forecast"] == pytest.approx(100 + 2 * i + weekly[i % 7], abs=1e-6)
        assert r["lower"] <= r["forecast"] <= r["upper"]


def test_anomaly_flags_a_planted_spike(spark):
    start = date(2026, 1, 5)
    rows = []
    for i in range(42):
        day = start + timedelta(days=i)
        pushes = 300 if i == 30 else 60 + (i % 3)
        rows += [("PushEvent", day)] * pushes + [("WatchEvent", day)] * 40
    staged = spark.createDataFrame(rows, "event_type string, event_date date")
    flags = {r["event_date"]: r for r in trends.anomaly_days(staged).collect()}
    spike = flags[start + timedelta(days=30)]
    assert spike["is_anomaly"] and "volume_high" in spike["reasons"]
    assert sum(r["is_anomaly"] for r in flags.values()) == 1


def test_sampled_shares_near_true_shares(spark, tables, staged_rows):
    got = {r["event_type"]: r for r in analyses.sampled_type_shares(spark, tables).collect()}
    n, rows = sum(r["sampled_rows"] for r in got.values()), len(staged_rows)
    assert abs(n - rows / 100) <= 4 * (rows / 100) ** 0.5 + 3
    for kind, p in staged_rows["event_type"].value_counts(normalize=True).items():
        share = got[kind]["est_share"] if kind in got else 0.0
        assert abs(share - p) <= 4 * (p * (1 - p) / n) ** 0.5 + 3 / n, kind
