"""Jobs for data-quality profiles, landing and run recovery, each reading a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import landing, profiling, runs
from eventlens.operators.staging import stage_events, usable
from eventlens.session import configure
from eventlens.sources.tables import read_table

DEFAULT_LANDING_DAY = "2026-11-02"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "events_raw")


def staging_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.staging_null_profile(stage_events(_raw(spark, tables_dir)))


def duplicate_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return profiling.duplicate_event_ids(raw.where(usable(raw)))


def unaccepted_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    kinds = read_table(spark, tables_dir, "event_kinds")
    return profiling.unaccepted_event_types(stage_events(_raw(spark, tables_dir)), kinds)


def dropped_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.dropped_raw_rows(_raw(spark, tables_dir))


def late_loaded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.late_loaded_events(_raw(spark, tables_dir))


def load_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.load_metrics(_raw(spark, tables_dir))


def actor_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.actor_renames(stage_events(_raw(spark, tables_dir)))


def repo_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.repo_renames(stage_events(_raw(spark, tables_dir)))


def hourly_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest over the archive's whole date range."""
    configure(spark)
    hours = read_table(spark, tables_dir, "archive_hours")
    first, last = hours.agg(F.min("archive_date"), F.max("archive_date")).first()
    return landing.hourly_manifest(spark, first.isoformat(), last.isoformat())


def pending_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return landing.pending_hours(
        read_table(spark, tables_dir, "archive_hours"), read_table(spark, tables_dir, "lake_objects")
    )


def landing_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing report per archive date; ``landing.assert_landed`` gates on it."""
    configure(spark)
    return landing.landing_check(
        read_table(spark, tables_dir, "archive_hours"), read_table(spark, tables_dir, "lake_objects")
    )


def day_landing_plan(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_LANDING_DAY
) -> DataFrame:
    """What landing ``day`` will do, without copying anything: per hour, whether its file is
    already in the lake, or what the archive answers.

    Fails when an hour answers with an error or when no hour of the day is landed.
    """
    configure(spark)
    plan = landing.plan_day_landing(
        spark,
        day,
        read_table(spark, tables_dir, "lake_objects"),
        read_table(spark, tables_dir, "archive_hours"),
    )
    rows = plan.collect()
    landing.assert_outcomes(day, rows)
    return spark.createDataFrame(rows, plan.schema)


def restart_incomplete_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return runs.restart_points(read_table(spark, tables_dir, "task_runs"))


def archive_coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every archive hour, whether its events reached the raw table or where they were lost."""
    return landing.archive_coverage(
        read_table(spark, tables_dir, "archive_hours"),
        read_table(spark, tables_dir, "lake_objects"),
        stage_events(_raw(spark, tables_dir)),
    )
