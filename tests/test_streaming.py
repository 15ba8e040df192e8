"""Streaming jobs equal their batch counterparts, a stopped ingest resumes exactly once, and
counts resumed from a checkpoint take in files that arrive later."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlens.functions.calendar import utc_hour_start
from eventlens.operators import marts, pull_requests
from eventlens.operators.staging import stage_events
from eventlens.plans import streams
from eventlens.schema import RAW_TABLE
from eventlens.session import configure
from eventlens.sources.tables import read_table
from eventlens.streaming import jobs
from tests.conftest import assert_same_rows, data_dir, duck_rows, spark_rows


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_hourly_type_counts_equal_batch(spark, tables):
    streamed = streams.stream_hourly_type_counts(spark, tables)
    staged = stage_events(read_table(spark, tables, "events_raw"))
    batch = staged.groupBy(utc_hour_start("created_at").alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )
    assert_same_rows(spark_rows(streamed), spark_rows(batch))


def test_daily_unique_actors_equal_daily_mart(spark, tables):
    streamed = streams.stream_daily_unique_actors(spark, tables)
    daily = marts.daily_activity(stage_events(read_table(spark, tables, "events_raw")))
    expected = daily.select("event_date", F.col("total_events").alias("events"), "unique_actors")
    assert_same_rows(spark_rows(streamed), spark_rows(expected), ordered=True)


def test_dedup_keeps_one_copy_per_id(spark, tables):
    streamed = streams.stream_dedup_events(spark, tables)
    staged = stage_events(read_table(spark, tables, "events_raw"))
    assert streamed.count() == staged.select("event_id").distinct().count()
    assert streamed.groupBy("event_id").count().where("count > 1").count() == 0
    # Every kept row is one of its id's staged copies.
    missing = streamed.join(staged, ["event_id", "event_type", "created_at"], "left_anti")
    assert missing.count() == 0


def _split_lines(spark, tables, parts=4):
    """Copy the lake lines into several Parquet files so the stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="lines-")
    lines = read_table(spark, tables, "lake_lines")
    lines.repartition(parts, "file_path").write.parquet(f"{folder}/lake_lines.parquet")
    return folder


def test_hourly_counts_resume_when_new_files_arrive(spark, tables):
    configure(spark)
    jobs.use_rocksdb_state(spark)
    raw = read_table(spark, tables, "events_raw")
    source = tempfile.mkdtemp(prefix="raw-")
    work = tempfile.mkdtemp(prefix="hourly-")
    early = raw.where(F.col("load_date") < F.lit("2026-10-01").cast("date"))
    late = raw.where(F.col("load_date") >= F.lit("2026-10-01").cast("date"))

    def run():
        stream = spark.readStream.schema(RAW_TABLE).parquet(f"{source}/events_raw.parquet")
        jobs.hourly_type_partials(stream, f"{work}/partials", f"{work}/checkpoint")
        partials = spark.read.parquet(f"{work}/partials").drop("batch_id")
        return jobs.sum_partials(partials, ["window_start", "event_type"], "events")

    early.write.parquet(f"{source}/events_raw.parquet/part=1")
    run()
    late.write.parquet(f"{source}/events_raw.parquet/part=2")
    resumed = run()
    staged = stage_events(raw)
    batch = staged.groupBy(utc_hour_start("created_at").alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )
    assert_same_rows(spark_rows(resumed), spark_rows(batch))


@pytest.mark.parametrize(
    "job", [streams.stream_hourly_type_counts, streams.stream_daily_unique_actors, streams.stream_dedup_events]
)
def test_jobs_called_again_take_in_only_new_files(spark, job):
    raw = read_table(spark, data_dir("sf0.001"), "events_raw")
    source, work = tempfile.mkdtemp(prefix="raw-"), tempfile.mkdtemp(prefix="work-")
    is_early = F.col("load_date") < F.lit("2026-10-01").cast("date")
    for part in (raw.where(is_early), raw.where(~is_early)):
        part.write.mode("append").parquet(f"{source}/events_raw.parquet")
        resumed = job(spark, source, work)
    at_once = job(spark, source)
    if job is streams.stream_dedup_events:  # which copy of an event is kept is open
        resumed, at_once = resumed.select("event_id"), at_once.select("event_id")
    assert_same_rows(spark_rows(resumed), spark_rows(at_once))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pull_request_board_equals_the_sql(spark, duck_factory, scale):
    streamed = streams.stream_pull_request_board(spark, data_dir(scale))
    expected = duck_rows(duck_factory(data_dir(scale)), pull_requests.PULL_REQUEST_BOARD_SQL)
    assert_same_rows(spark_rows(streamed), expected)


def test_pull_request_board_takes_late_and_repeated_events(spark, duck_factory):
    events = read_table(spark, data_dir("sf0.01"), "pull_events")
    source, work = tempfile.mkdtemp(prefix="pulls-"), tempfile.mkdtemp(prefix="board-")
    newer = F.col("created_at") >= F.lit("2026-10-01").cast("timestamp")
    # The newer half comes first; the last part repeats some events of both.
    for part in (events.where(newer), events.where(~newer), events.where("id like '%7'")):
        part.write.mode("append").parquet(f"{source}/pull_events.parquet")
        board = streams.stream_pull_request_board(spark, source, work)
    expected = duck_rows(duck_factory(data_dir("sf0.01")), pull_requests.PULL_REQUEST_BOARD_SQL)
    assert_same_rows(spark_rows(board), expected)


def test_single_file_tables_stream_from_a_uri(spark, tables):
    by_uri = streams.stream_hourly_type_counts(spark, f"file://{tables}")
    assert_same_rows(spark_rows(by_uri), spark_rows(streams.stream_hourly_type_counts(spark, tables)))
