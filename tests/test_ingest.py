"""Lake parsing against a brute-force Python parser, and the load rules of the raw table."""

from __future__ import annotations

import json
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventlens.operators import activity
from eventlens.operators.staging import stage_events
from eventlens.sources.tables import read_table

_ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2}| UTC)?$")


def _timestamp(value):
    """created_at as the loader accepts it, or raise ValueError."""
    if value is None:
        return None
    if isinstance(value, bool):
        raise ValueError
    if isinstance(value, int):
        return datetime(1970, 1, 1) + timedelta(seconds=value)
    if not isinstance(value, str):
        raise ValueError
    m = _ISO.match(value)
    if not m:
        raise ValueError
    day, clock, frac, zone = m.groups()
    ts = datetime.fromisoformat(f"{day}T{clock}{(frac or '').ljust(7, '0') if frac else ''}")
    if zone and zone not in ("Z", " UTC"):
        sign = 1 if zone[0] == "+" else -1
        hh, mm = zone[1:].split(":")
        ts -= sign * timedelta(hours=int(hh), minutes=int(mm))
    return ts


def _struct_id(value):
    if value is None:
        return None
    if not isinstance(value, dict):
        raise ValueError
    ident = value.get("id")
    if ident is not None and (isinstance(ident, bool) or not isinstance(ident, int)):
        raise ValueError
    return ident


def _text(value):
    if value is None:
        return None
    return str(value)


def reference_parse(file_path, line_no, line):
    """Brute-force parse of one lake line into (file_path, line_no, is_bad, id, type, actor_id,
    repo_id, created_at) rows."""
    if line.strip() == "":
        return []
    try:
        value = json.loads(line)
    except ValueError:
        elements = [None]
    else:
        elements = value if isinstance(value, list) else [value]
    events = []
    bad = False
    for element in elements:
        if not isinstance(element, dict):
            bad = True
            events.append(None)
            continue
        try:
            public = element.get("public")
            if public is not None and not isinstance(public, bool):
                raise ValueError
            _struct_id(element.get("org"))
            events.append(
                (
                    _text(element.get("id")),
                    _text(element.get("type")),
                    _struct_id(element.get("actor")),
                    _struct_id(element.get("repo")),
                    _timestamp(element.get("created_at")),
                )
            )
        except ValueError:
            bad = True
            events.append(None)
    rows = []
    for event in events:
        if bad:
            rows.append((file_path, line_no, True, None, None, None, None, None))
        else:
            rows.append((file_path, line_no, False, *event))
    return rows


# Made-up lake lines for the tests: every odd case the parser must handle.
ODD_LINES = [
    '{"id":"a1","type":"PushEvent","actor":{"id":1,"login":"ann","site_admin":false},'
    '"payload":{"size":2,"size":3},"public":true,"created_at":"2026-03-07T00:00:00Z","x":1}',
    '{"id":2,"type":"PushEvent","created_at":"2026-03-07T01:00:00+02:00"}',
    '{"id":"a3","type":"WatchEvent","created_at":"2026-03-07 05:00:00.123456 UTC"}',
    '{"id":"a4","type":"WatchEvent","created_at":1772841600}',
    '[{"id":"a5","type":"ForkEvent","created_at":"2026-03-07T02:00:00Z"},'
    '{"id":"a6","type":"ForkEvent","created_at":"2026-03-07T03:00:00Z"}]',
    "",
    "   ",
    "null",
    '{"id":"b1","type":"PushEvent","created_at":"nope"}',
    '{"id":"b2","type":"PushEvent","actor":{"id":"7"},"created_at":"2026-03-07T00:00:00Z"}',
    '{"id":"b3","type":"PushEvent","public":"true","created_at":"2026-03-07T00:00:00Z"}',
    '{"id":"b4","type":"Pu',
    "{}",
]


def _odd_frame(spark, day_dir="raw/2026/03/07/00.json.gz"):
    rows = [(day_dir, i + 1, line) for i, line in enumerate(ODD_LINES)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def test_touched_dates_reach_the_scan_as_separate_ranges(spark, sf001):
    staged = stage_events(read_table(spark, sf001, "events_raw"))
    dates = [date(2011, 2, 3), date(2026, 10, 1), date(2026, 10, 2)]
    found = activity.on_dates(staged, dates)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = found._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = re.search(r"PushedFilters: \[(.*)\], ReadSchema", plan, re.S).group(1)
    assert pushed.count("GreaterThanOrEqual(created_at") == 2, pushed
    assert found.count() == staged.where(F.col("event_date").isin(dates)).count() > 0
    assert activity.on_dates(staged, []).count() == 0
