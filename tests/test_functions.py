"""Column helpers: UTC calendar fields, week starts, run dates and archive addresses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from eventlens.functions.calendar import (
    data_date_of_run,
    day_of_week,
    utc_date,
    utc_hour,
    utc_hour_start,
    week_start,
)


def test_utc_fields_ignore_the_session_zone(spark):
    rows = [
        ("2024-01-07T01:00:00Z",),
        ("2024-01-06T23:59:59.999999Z",),
        ("1969-12-31T23:30:00Z",),
        ("2026-03-07T23:30:00-02:00",),
    ]
    df = spark.createDataFrame(rows, "text string").select(
        F.to_timestamp("text", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX").alias("ts")
    )
    out = df.select(
        utc_date("ts").alias("d"),
        utc_hour("ts").alias("h"),
        F.date_format(utc_hour_start("ts"), "mm:ss").alias("start"),
    ).collect()
    assert [(r["d"], r["h"]) for r in out] == [
        (date(2024, 1, 7), 1),
        (date(2024, 1, 6), 23),
        (date(1969, 12, 31), 23),
        (date(2026, 3, 8), 1),
    ]
    assert all(r["start"] == "00:00" for r in out)


def test_weekdays_weeks_and_run_dates(spark):
    days = [date(2024, 1, 7), date(2024, 1, 8), date(2024, 1, 13), date(2024, 1, 14)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    out = df.select(
        day_of_week("d").alias("dow"), week_start("d").alias("week"), data_date_of_run("d").alias("run")
    ).collect()
    assert [r["dow"] for r in out] == [1, 2, 7, 1]
    assert [r["week"] for r in out] == [
        date(2024, 1, 1),
        date(2024, 1, 8),
        date(2024, 1, 8),
        date(2024, 1, 8),
    ]
    assert out[0]["run"] == date(2024, 1, 6)
