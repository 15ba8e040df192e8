"""Trending repositories and actor sessions.

Both rank or order events inside one key (a repository, an actor), so each uses a window
partitioned by that key. To keep a hot key (an automation account with a tenth of all events)
from putting all its events into one task, each window runs over pre-aggregated rows whose
number is bounded by time, not by volume: one row per repository and day with stars, and one
row per actor and active minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def repo_star_growth(staged: DataFrame, days: int = 7) -> DataFrame:
    """Per repository and day with stars: new stars, and stars over the ``days`` calendar days
    ending that day."""
    daily = (
        staged.where((F.col("event_type") == "WatchEvent") & F.col("repo_name").isNotNull())
        .groupBy("repo_name", "event_date")
        .agg(F.count(F.lit(1)).alias("stars"))
    )
    trailing = (
        Window.partitionBy("repo_name")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.withColumn(f"stars_{days}d", F.sum("stars").over(trailing))


def actor_sessions(staged: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each actor: runs of events with no pause longer than ``gap_minutes``.

    Events are first folded into (actor, minute) buckets keeping the first and last time of
    each; as a pause longer than the gap cannot fall inside one minute, sessions split exactly
    between buckets. Returns actor_login, session_start, session_end, events, active_minutes.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    minute = F.floor(F.unix_micros("created_at") / F.lit(MICROS_PER_MINUTE))
    buckets = (
        staged.where(F.col("actor_login").isNotNull())
        .groupBy("actor_login", minute.alias("minute"))
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            F.count(F.lit(1)).alias("events"),
        )
    )
    in_order = Window.partitionBy("actor_login").orderBy("minute")
    previous_end = F.lag("last_at").over(in_order)
    starts = buckets.withColumn(
        "starts",
        F.when(previous_end.isNull() | (F.col("first_at") > previous_end + gap), 1).otherwise(0),
    )
    numbered = starts.withColumn(
        "session",
        F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return numbered.groupBy("actor_login", "session").agg(
        F.min("first_at").alias("session_start"),
        F.max("last_at").alias("session_end"),
        F.sum("events").alias("events"),
        F.count(F.lit(1)).alias("active_minutes"),
    ).drop("session")


# Reference SQL (DuckDB dialect) over a view named events_raw, used by the tests.
REPO_STAR_GROWTH_SQL = """
WITH daily AS (
  SELECT repo.name AS repo_name, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS event_date,
         count(*) AS stars
  FROM events_raw
  WHERE id IS NOT NULL AND type = 'WatchEvent' AND created_at IS NOT NULL
    AND repo.name IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.repo_name, a.event_date, a.stars,
       CAST((SELECT sum(b.stars) FROM daily b
             WHERE b.repo_name = a.repo_name AND b.event_date BETWEEN a.event_date - 6
                   AND a.event_date) AS BIGINT) AS stars_7d
FROM daily a
"""
