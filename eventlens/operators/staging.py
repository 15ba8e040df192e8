"""Staging: clean and flatten raw events into one row per usable event.

Rows missing the event id, type or creation time are dropped; everything else is kept,
including exact repeats, non-public events and events without an actor or repository.
Nested fields are flattened and UTC calendar fields are added. No shuffle: this is a filter and
a projection that Catalyst fuses into the scan, pruned to the nested fields actually read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.calendar import day_of_week, utc_date, utc_hour

REQUIRED_FIELDS = ("id", "type", "created_at")


def usable(raw: DataFrame) -> Column:
    """Predicate keeping raw rows that have every required field (empty strings pass)."""
    cond = F.lit(True)
    for name in REQUIRED_FIELDS:
        cond = cond & F.col(name).isNotNull()
    return cond


def stage_events(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Staging rows from raw-table rows, plus the raw columns named in ``extra`` at the end.

    When the raw table stores ``event_date`` (as the partitioned warehouse table does) it is
    reused, so a filter on ``event_date`` prunes partitions.
    """
    event_date = F.col("event_date") if "event_date" in raw.columns else utc_date("created_at")
    staged = raw.where(usable(raw)).select(
        F.col("id").alias("event_id"),
        F.col("type").alias("event_type"),
        F.col("actor.id").alias("actor_id"),
        F.col("actor.login").alias("actor_login"),
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("repo_name"),
        F.col("org.login").alias("org_login"),
        F.col("created_at"),
        event_date.alias("event_date"),
        utc_hour("created_at").alias("event_hour"),
        F.col("public"),
        *[F.col(name) for name in extra],
    )
    return staged.select(
        *staged.columns[:10],
        day_of_week("event_date").alias("event_day_of_week"),
        "public",
        *extra,
    )


def publish_staging(raw: DataFrame, view_name: str = "staging_events") -> DataFrame:
    """Stage ``raw`` and publish it as a temporary view; nothing is stored."""
    staged = stage_events(raw)
    staged.createOrReplaceTempView(view_name)
    return staged


# The same rows in SQL over a table or view named events_raw.
STAGING_SQL = """
SELECT id AS event_id, type AS event_type, actor.id AS actor_id, actor.login AS actor_login,
       repo.id AS repo_id, repo.name AS repo_name, org.login AS org_login, created_at,
       CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS event_date,
       CAST(hour(created_at AT TIME ZONE 'UTC') AS BIGINT) AS event_hour,
       CAST(dayofweek(created_at AT TIME ZONE 'UTC') + 1 AS BIGINT) AS event_day_of_week,
       public
FROM events_raw
WHERE id IS NOT NULL AND type IS NOT NULL AND created_at IS NOT NULL
"""
