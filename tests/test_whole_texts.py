"""Text after the first JSON value counts, and batches without good events replace older ones."""

from __future__ import annotations

import tempfile
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from eventlens.functions.calendar import date_in_path
from eventlens.functions.payload import parsed, with_parsed_payload
from eventlens.operators.profiling import duplicate_event_ids
from eventlens.operators.trends import anomaly_days
from eventlens.schema import RAW_TABLE
from eventlens.session import configure

# Made-up lines; EVENT is a whole one.
EVENT = '{"id":"1","type":"PushEvent","payload":{"a":1,"a":2},"created_at":"2026-10-31T01:00:00Z"}'


def test_payload_validity(spark):
    configure(spark)
    texts = {'{"a":1}': True, " 1 ": True, "null": True, '{"a":1} x': False, "1 2": False, "": False, "[1]]": False}
    table = spark.createDataFrame([(x,) for x in texts], "payload string")
    rows = with_parsed_payload(table).select("payload", parsed().isNotNull().alias("valid")).collect()
    assert {r.payload: r.valid for r in rows} == texts


def test_path_with_an_impossible_month_has_no_day(spark):
    paths = spark.createDataFrame([("raw/2026/13/01/00.json.gz",), ("raw/2026/12/01/00.json.gz",)], "p string")
    days = [r[0] for r in paths.select(date_in_path(F.col("p"))).collect()]
    assert days == [None, date(2026, 12, 1)]


def test_copies_differ_where_a_value_sits_in_another_field(spark):
    actors = [(1, "a", None, None, "link", None), (1, "a", None, None, None, "link")]
    rows = [("1", "PushEvent", actor, None, None, "{}", True, None, None) for actor in actors]
    copies = duplicate_event_ids(spark.createDataFrame(rows, RAW_TABLE)).collect()
    assert [(r.copies, r.identical) for r in copies] == [(2, False)]


def test_a_day_without_events_is_an_anomaly(spark):
    start = date(2026, 1, 5)
    days = [start + timedelta(days=i) for i in range(42) if i != 30]
    rows = [("PushEvent", day) for day in days for _ in range(60 + day.day % 3)]
    found = anomaly_days(spark.createDataFrame(rows, "event_type string, event_date date")).where("is_anomaly")
    assert [(r.event_date, r.total_events, r.reasons) for r in found.collect()] == [
        (start + timedelta(days=30), 0, "volume_low")
    ]
