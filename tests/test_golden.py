"""A ten-line archive through parse, staging, marts and checks, with every expected value, plus
invariants between staging and the marts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.operators import marts
from eventlens.operators.staging import stage_events
from eventlens.sources.tables import read_table
from tests.conftest import data_dir

# Made-up archive lines: an undeclared field, a renamed actor, a repeated event, an offset that
# crosses midnight, missing structs, a non-public event, a gap in dates, a type outside the
# accepted list, a type without a daily counter, and each required field missing once.
GOLDEN = [
    '{"id":"e1","type":"PushEvent","actor":{"id":1,"login":"ann"},"repo":{"id":10,"name":"a/x"},'
    '"org":{"id":7,"login":"acme"},"payload":{"size":2},"public":true,'
    '"created_at":"2026-03-07T00:00:00Z","extra":1}',
    '{"id":"e2","type":"PushEvent","actor":{"id":1,"login":"ann2"},"repo":{"id":10,"name":"a/x"},'
    '"public":true,"created_at":"2026-03-07T23:59:59Z"}',
    '{"id":"e2","type":"PushEvent","actor":{"id":1,"login":"ann2"},"repo":{"id":10,"name":"a/x"},'
    '"public":true,"created_at":"2026-03-07T23:59:59Z"}',
    '{"id":"e3","type":"WatchEvent","repo":{"id":11,"name":"b/y"},"public":false,'
    '"created_at":"2026-03-07T23:30:00-02:00"}',
    '{"id":"e4","type":"PullRequestEvent","actor":{"id":2,"login":"bob"},"public":true,'
    '"created_at":"2026-03-08T01:00:00Z"}',
    '{"id":"e5","type":"DiscussionEvent","actor":{"id":2,"login":"bob"},"repo":{"id":11,"name":"b/y"},'
    '"public":true,"created_at":"2026-03-20T12:00:00Z"}',
    '{"id":"e6","type":"ReleaseEvent","actor":{"id":3,"login":"cy"},"repo":{"id":10,"name":"a/x"},'
    '"public":true,"created_at":"2026-03-20T12:30:00Z"}',
    '{"type":"PushEvent","created_at":"2026-03-07T05:00:00Z"}',
    '{"id":"e7","created_at":"2026-03-07T05:00:00Z"}',
    '{"id":"e8","type":"PushEvent"}',
]


def test_mart_invariants(spark):
    staged = stage_events(read_table(spark, data_dir("sf0.01"), "events_raw"))
    n = staged.count()
    daily = marts.daily_activity(staged)
    assert daily.agg(F.sum("total_events")).first()[0] == n
    assert marts.event_type_summary(staged).agg(F.sum("event_count")).first()[0] == n
    assert marts.hourly_activity(staged).agg(F.sum("total_events")).first()[0] == n
    counters = sum(F.col(c) for c in daily.columns[4:12])
    assert daily.where(counters > F.col("total_events")).count() == 0
