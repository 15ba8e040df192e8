"""Jobs that run the streaming pipelines over a tables folder to the end of the available data
and return their stored results.

Each job keeps its results and checkpoint in a work folder. Called again with the same folder it
takes in only what is new; without one it starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.pull_requests import pull_request_board
from eventlens.plans.warehouse import Warehouse
from eventlens.schema import LAKE_LINES, RAW_TABLE
from eventlens.session import configure, new_work_dir
from eventlens.sources.tables import stream_table
from eventlens.streaming import jobs

INGESTED = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("load_date", T.DateType()),
    ]
)


def _start(spark: SparkSession, name: str, work: str | None) -> str:
    configure(spark)
    jobs.use_rocksdb_state(spark)
    return work or new_work_dir(spark, name)


def ingest_lake_stream(
    spark: SparkSession, tables_dir: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the lake lines of ``tables_dir`` into the raw table of the warehouse at ``work``;
    return the streamed events."""
    streamed = Warehouse(work).streamed_path
    lines = stream_table(spark, tables_dir, "lake_lines", LAKE_LINES, max_files_per_trigger)
    jobs.ingest_lake(lines, streamed, f"{work}/streamed_quarantine", f"{work}/checkpoints/ingest")
    raw = jobs.read_batch_folders(spark, streamed, INGESTED)
    return raw.select(*INGESTED.fieldNames())


def stream_ingest_lake(
    spark: SparkSession, tables_dir: str, work: str | None = None
) -> DataFrame:
    return ingest_lake_stream(spark, tables_dir, _start(spark, "stream-ingest", work))


def stream_hourly_type_counts(
    spark: SparkSession, tables_dir: str, work: str | None = None
) -> DataFrame:
    """Events per (UTC hour, type) over the raw table read as a stream."""
    work = _start(spark, "stream-hourly", work)
    raw = stream_table(spark, tables_dir, "events_raw", RAW_TABLE)
    jobs.hourly_type_partials(raw, f"{work}/partials", f"{work}/checkpoint")
    schema = "window_start timestamp, event_type string, events bigint"
    partials = jobs.read_batch_folders(spark, f"{work}/partials", schema)
    return jobs.sum_partials(partials, ["window_start", "event_type"], "events")


def stream_daily_unique_actors(
    spark: SparkSession, tables_dir: str, work: str | None = None
) -> DataFrame:
    """Staged events and exact distinct actors per UTC date over the raw table as a stream."""
    work = _start(spark, "stream-daily-actors", work)
    jobs.daily_event_partials(
        stream_table(spark, tables_dir, "events_raw", RAW_TABLE),
        f"{work}/events",
        f"{work}/checkpoints/events",
    )
    jobs.daily_new_actor_partials(
        stream_table(spark, tables_dir, "events_raw", RAW_TABLE),
        f"{work}/actors",
        f"{work}/checkpoints/actors",
    )
    events = jobs.sum_partials(
        jobs.read_batch_folders(spark, f"{work}/events", "event_date date, events bigint"),
        ["event_date"],
        "events",
    )
    actors = jobs.sum_partials(
        jobs.read_batch_folders(spark, f"{work}/actors", "event_date date, unique_actors bigint"),
        ["event_date"],
        "unique_actors",
    )
    # One row per day on each side.
    return (
        events.join(actors, "event_date", "left")
        .select("event_date", "events", F.coalesce("unique_actors", F.lit(0)).alias("unique_actors"))
        .orderBy("event_date")
    )


def stream_dedup_events(
    spark: SparkSession, tables_dir: str, work: str | None = None
) -> DataFrame:
    """One row per distinct staged event id over the raw table read as a stream."""
    work = _start(spark, "stream-dedup", work)
    jobs.dedup_events(
        stream_table(spark, tables_dir, "events_raw", RAW_TABLE), f"{work}/events", f"{work}/checkpoint"
    )
    return spark.read.parquet(f"{work}/events")


STATE_SUMMARY = (
    "repo_id bigint, number bigint, latest struct<created_at: timestamp, closes: boolean>, merged_at timestamp"
)


def stream_pull_request_board(
    spark: SparkSession, tables_dir: str, work: str | None = None
) -> DataFrame:
    """State and reviews of every pull request over the pull request events read as a stream."""
    work = _start(spark, "stream-pull-requests", work)
    jobs.pull_request_state_partials(
        stream_table(spark, tables_dir, "pull_events", RAW_TABLE),
        f"{work}/states",
        f"{work}/checkpoints/states",
    )
    jobs.new_review_partials(
        stream_table(spark, tables_dir, "pull_events", RAW_TABLE),
        f"{work}/reviews",
        f"{work}/checkpoints/reviews",
    )
    return pull_request_board(
        jobs.read_batch_folders(spark, f"{work}/states", STATE_SUMMARY),
        jobs.read_batch_folders(spark, f"{work}/reviews", "repo_id bigint, number bigint, reviews bigint"),
    )
