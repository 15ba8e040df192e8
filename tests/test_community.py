"""Pull request, community and format reports over rows made up for these tests."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

import pytest

from eventlens.operators import community, pull_requests
from eventlens.operators.staging import stage_events
from eventlens.schema import RAW_TABLE
from eventlens.session import configure


@pytest.fixture
def staged(spark):
    configure(spark)

    def build(rows):
        """Staged events from (type, actor id, repository id, time, payload)."""
        events = [
            {
                "id": str(i),
                "type": kind,
                "actor": None if actor is None else {"id": actor, "login": f"person-{actor}"},
                "repo": None if repo is None else {"id": repo, "name": "made/up"},
                "payload": payload,
                "created_at": datetime.fromisoformat(at).replace(tzinfo=timezone.utc),
            }
            for i, (kind, actor, repo, at, payload) in enumerate(rows)
        ]
        return stage_events(spark.createDataFrame(events, RAW_TABLE), ("payload",))

    return build


def pr(action, number, at, repo=1, merged=False):
    payload = json.dumps({"action": action, "number": number, "pull_request": {"merged": merged}})
    return ("PullRequestEvent", 7, repo, at, payload)


def rows(df, *keys):
    return [tuple(r) for r in df.orderBy(*keys).collect()]


def test_merge_latency(staged):
    events = [
        pr("closed", 1, "2026-09-01T00:00:00", merged=True),  # before the opening: no merge of it
        pr("opened", 1, "2026-09-01T10:00:00"),
        pr("opened", 1, "2026-09-01T10:00:00"),
        pr("closed", 1, "2026-09-02T10:00:00", merged=True),
        pr("closed", 1, "2026-09-03T10:00:00", merged=True),
        pr("opened", 2, "2026-09-02T09:00:00"),
        pr("closed", 2, "2026-09-02T09:00:10.500000", merged=True),
        pr("opened", 3, "2026-09-02T09:00:00"),
        pr("closed", 3, "2026-09-02T10:00:00"),
        ("PullRequestEvent", 7, 1, "2026-09-02T09:00:00", '{"action":"opened","number":"4"}'),
        ("PullRequestEvent", 7, 1, "2026-09-02T09:00:00", "{"),
    ]
    found = rows(pull_requests.merge_latency(staged(events)), "merge_date")
    assert found == [(1, date(2026, 9, 2), 2, 43205.25, 43205.25, 86400.0)]
    assert rows(pull_requests.merge_latency(staged([])), "merge_date") == []


def test_backlog_daily(staged, spark):
    events = [
        pr("opened", 1, "2026-09-01T10:00:00"),
        pr("opened", 2, "2026-09-02T10:00:00"),
        pr("closed", 1, "2026-09-03T10:00:00"),
        pr("reopened", 1, "2026-09-03T10:00:00"),  # same time: the close is the last
        pr("closed", 2, "2026-09-04T10:00:00"),
        pr("reopened", 2, "2026-09-04T11:00:00"),
        pr("labeled", 9, "2026-09-09T11:00:00"),
        pr("closed", 5, "2026-09-05T11:00:00", repo=2),
    ]
    report = pull_requests.backlog_daily(staged(events))
    found = [
        (r.repo_id, r.day.day, r.open_prs, r.since)
        for r in report.selectExpr("*", "unix_seconds(oldest_since) div 86400 - unix_date(date('2026-09-01')) + 1 AS since").orderBy("repo_id", "day").collect()
    ]
    assert found == [(1, 1, 1, 1), (1, 2, 2, 1), (1, 3, 1, 2), (1, 4, 1, 2), (1, 5, 1, 2), (2, 5, 0, None)]
    assert rows(pull_requests.backlog_daily(staged([])), "day") == []


def test_retention_has_a_row_for_silent_weeks(staged):
    # Mondays: 2026-09-07, 14, 21.
    events = [
        ("PushEvent", 1, 1, "2026-09-07T00:00:00", None),
        ("PushEvent", 2, 1, "2026-09-13T23:59:59", None),
        ("PushEvent", 1, 1, "2026-09-21T00:00:00", None),
        ("PushEvent", 3, None, "2026-09-22T00:00:00", None),
        ("PushEvent", None, 1, "2026-10-22T00:00:00", None),
    ]
    assert rows(community.actor_retention_weekly(staged(events)), "cohort_week", "weeks_since") == [
        (date(2026, 9, 7), 0, 2, 2, 1.0),
        (date(2026, 9, 7), 1, 2, 0, 0.0),
        (date(2026, 9, 7), 2, 2, 1, 0.5),
        (date(2026, 9, 21), 0, 1, 1, 1.0),
    ]


@pytest.mark.parametrize(
    "pushes,factor,top",
    [([5, 5], 1, 0.5), ([1] * 5, 3, 0.2), ([4, 3, 3, 3], 2, 4 / 13), ([2, 2, 2, 1], 2, 2 / 7), ([9], 1, 1.0)],
)
def test_bus_factor(staged, pushes, factor, top):
    events = [
        ("PushEvent", person, 1, "2026-09-07T00:00:00", None)
        for person, n in enumerate(pushes)
        for _ in range(n)
    ]
    assert rows(community.repo_bus_factor(staged(events)), "repo_id") == [
        (1, sum(pushes), len(pushes), factor, top)
    ]


def test_throwaway_stars(staged):
    star = "WatchEvent"
    events = [
        (star, 1, 1, "2026-09-08T00:00:00", None),
        (star, 1, 1, "2026-09-08T01:00:00", None),
        (star, 2, 1, "2026-09-07T00:00:00", None),
        (star, 3, 1, "2026-09-07T00:00:00", None),  # also starred on another day
        (star, 3, None, "2026-09-09T00:00:00", None),
        (star, 4, 1, "2026-09-07T00:00:00", None),  # also pushed
        ("PushEvent", 4, None, "2026-09-07T00:00:00", None),
        (star, 4, 2, "2026-09-07T00:00:00", None),
    ]
    assert rows(community.throwaway_star_share(staged(events)), "repo_id") == [
        (1, 4, 2, 0.5, date(2026, 9, 7)),
        (2, 1, 0, 0.0, None),
    ]
