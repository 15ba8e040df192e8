"""Structured Streaming jobs over the lake lines and the raw table.

Every job keeps a checkpoint, so a stopped job resumes where it left off. Outputs are made
exactly-once in one of two ways:

- micro-batch writers (``foreachBatch``) write each batch to its own ``batch_id=N`` folder with
  overwrite, so a batch replayed after a failure replaces its own earlier attempt;
- the Parquet file sink, whose commit log only exposes files of committed batches.

No job drops late rows, so no watermark bounds the state of the stateful jobs (distinct pairs
and seen ids). Their state grows with the number of distinct keys, not with events, and lives in
the RocksDB state store, which keeps it on local disk rather than in executor memory.

``run_to_end`` drives a job over everything available now and stops, which is how a scheduled
run (or a test) uses these jobs; the same queries run continuously with a processing-time
trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventlens.functions.calendar import utc_hour_start
from eventlens.operators.pull_requests import board_states, pull_request_reviews
from eventlens.operators.staging import stage_events
from eventlens.sources.lake import parse_lines, with_load_date

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    current = spark.conf.get(STATE_STORE, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(STATE_STORE, ROCKSDB)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start a streaming query over all data available now, wait for it and stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def batch_folder_writer(out_path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each batch to ``{out_path}/batch_id=N`` (overwrite)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return write


def read_batch_folders(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batch outputs written by ``batch_folder_writer`` (empty if none yet)."""
    try:
        return spark.read.schema(schema).parquet(path).drop("batch_id")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# -- lake ingest ---------------------------------------------------------------------------


def ingest_batch_writer(raw_path: str, quarantine_path: str):
    """foreachBatch function: parse a batch of lake lines; good events to the raw table, bad
    lines to the quarantine, both under the batch's own folder."""

    def write(lines: DataFrame, batch_id: int) -> None:
        parsed = with_load_date(parse_lines(lines, keep_line=True)).persist()
        try:
            good = parsed.where(~F.col("is_bad")).drop("is_bad", "position", "line")
            good.write.mode("overwrite").parquet(f"{raw_path}/batch_id={batch_id}")
            bad = parsed.where(F.col("is_bad") & (F.col("position") == 0)).select(
                "file_path", "line_no", "line", "load_date"
            )
            bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    return write


def ingest_lake(
    lines_stream: DataFrame, raw_path: str, quarantine_path: str, checkpoint: str
) -> None:
    """Append every good event of the streamed lake lines to the raw table and every bad line
    to the quarantine, resumable from ``checkpoint``."""
    writer = lines_stream.writeStream.foreachBatch(ingest_batch_writer(raw_path, quarantine_path))
    run_to_end(writer, checkpoint)


# -- aggregates over the raw table read as a stream -----------------------------------------


def hourly_type_partials(raw_stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Per micro-batch, staged rows counted per (UTC hour, event type), written as partial
    counts. No state: a late row simply adds to its own hour in a later partial."""

    def aggregate(batch: DataFrame) -> DataFrame:
        return batch.groupBy(
            utc_hour_start("created_at").alias("window_start"), "event_type"
        ).agg(F.count(F.lit(1)).alias("events"))

    staged = stage_events(raw_stream).select("created_at", "event_type")
    run_to_end(
        staged.writeStream.foreachBatch(_aggregate_then(aggregate, batch_folder_writer(out_path))),
        checkpoint,
    )


def _aggregate_then(aggregate, write):
    def run(batch: DataFrame, batch_id: int) -> None:
        write(aggregate(batch), batch_id)

    return run


def sum_partials(partials: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Fold partial counts into totals per key."""
    return partials.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))


def daily_event_partials(raw_stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Per micro-batch, staged rows counted per UTC event date, written as partial counts."""

    def aggregate(batch: DataFrame) -> DataFrame:
        return batch.groupBy("event_date").agg(F.count(F.lit(1)).alias("events"))

    staged = stage_events(raw_stream).select("event_date")
    run_to_end(
        staged.writeStream.foreachBatch(_aggregate_then(aggregate, batch_folder_writer(out_path))),
        checkpoint,
    )


def daily_new_actor_partials(raw_stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Each (UTC event date, login) pair is let through once (streaming state), and each batch
    counts its new pairs per date; summed over batches that is the exact distinct count."""
    pairs = (
        stage_events(raw_stream)
        .where(F.col("actor_login").isNotNull())
        .select("event_date", "actor_login")
        .dropDuplicates(["event_date", "actor_login"])
    )

    def aggregate(batch: DataFrame) -> DataFrame:
        return batch.groupBy("event_date").agg(F.count(F.lit(1)).alias("unique_actors"))

    run_to_end(
        pairs.writeStream.outputMode("append").foreachBatch(
            _aggregate_then(aggregate, batch_folder_writer(out_path))
        ),
        checkpoint,
    )


def dedup_events(raw_stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Keep the first copy seen of each staged event id (streaming state of seen ids), written
    with the Parquet file sink."""
    staged = stage_events(raw_stream).select("event_id", "event_type", "created_at")
    unique = staged.dropDuplicates(["event_id"])
    run_to_end(unique.writeStream.format("parquet").option("path", out_path), checkpoint)


def pull_request_state_partials(raw_stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Per micro-batch, the summary of each pull request that it touches. No state: summaries
    combine in any order, so an event may be late by any time."""
    staged = stage_events(raw_stream, ("payload",))
    run_to_end(
        staged.writeStream.foreachBatch(_aggregate_then(board_states, batch_folder_writer(out_path))),
        checkpoint,
    )


def new_review_partials(raw_stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Each review of a pull request is let through once (streaming state of seen reviews), and
    each batch counts its new reviews per pull request."""
    keys = ["repo_id", "number"]
    reviews = pull_request_reviews(stage_events(raw_stream, ("payload",))).dropDuplicates([*keys, "event_id"])

    def aggregate(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("reviews"))

    run_to_end(
        reviews.writeStream.outputMode("append").foreachBatch(
            _aggregate_then(aggregate, batch_folder_writer(out_path))
        ),
        checkpoint,
    )
