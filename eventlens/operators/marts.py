"""The three marts and the two dashboard feeds, built from staging rows.

Each mart is one hash aggregation over staging (partial aggregation before the shuffle, so hot
dates, types or cells are combined map-side) followed, where needed, by a window over the
already-aggregated rows: one row per day or per type, so the single-partition window is tiny.
Distinct counts are exact; Catalyst rewrites several of them in one aggregate with an Expand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.schema import DAILY_COUNTERS

TRAILING_ROWS = 7


def daily_activity(
    staged: DataFrame,
    counters: list[tuple[str, str]] = DAILY_COUNTERS,
    trailing_rows: int = TRAILING_ROWS,
) -> DataFrame:
    """One row per event date: totals, distinct actors and repositories, per-type counters and
    the mean of ``total_events`` over this row and the ``trailing_rows - 1`` rows before it.

    The trailing window counts rows, not calendar days, so a missing day stretches it.
    """
    daily = staged.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("actor_login").alias("unique_actors"),
        F.count_distinct("repo_name").alias("unique_repos"),
        *[
            F.count_if(F.col("event_type") == F.lit(kind)).alias(name)
            for name, kind in counters
        ],
    )
    return with_trailing_average(daily, trailing_rows).orderBy("event_date")


def with_trailing_average(daily: DataFrame, trailing_rows: int = TRAILING_ROWS) -> DataFrame:
    """Add ``total_events_7d_avg`` over ``trailing_rows`` rows in date order."""
    window = Window.orderBy("event_date").rowsBetween(-(trailing_rows - 1), 0)
    return daily.withColumn(
        "total_events_7d_avg", F.avg(F.col("total_events").cast("double")).over(window)
    )


def event_type_summary(staged: DataFrame) -> DataFrame:
    """One row per event type over all history: count, distinct actors and repositories, first
    and last day and share of all staged rows in percent (two decimals, halves away from zero).
    Ordered by count descending, ties by type."""
    summary = staged.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("actor_login").alias("unique_actors"),
        F.count_distinct("repo_name").alias("unique_repos"),
        F.min("event_date").alias("first_seen_date"),
        F.max("event_date").alias("last_seen_date"),
    )
    total = F.sum("event_count").over(Window.partitionBy())
    return summary.withColumn(
        "pct_of_total", F.round(F.col("event_count") * F.lit(100.0) / total, 2)
    ).orderBy(F.desc("event_count"), "event_type")


def hourly_activity(staged: DataFrame) -> DataFrame:
    """One row per occurring (UTC hour, weekday) cell with events and distinct actors, ordered by
    weekday then hour. At most 168 rows."""
    return (
        staged.groupBy("event_hour", "event_day_of_week")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_distinct("actor_login").alias("unique_actors"),
        )
        .orderBy("event_day_of_week", "event_hour")
    )


def type_distribution_feed(staged: DataFrame) -> DataFrame:
    """Event count per event type, for a categorical dashboard tile."""
    return staged.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))


def activity_trend_feed(staged: DataFrame) -> DataFrame:
    """Total events per event date, for a time-series dashboard tile."""
    return (
        staged.groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("total_events"))
        .orderBy("event_date")
    )


# Reference SQL (DuckDB dialect) over a view named events_raw, used by the tests.
_STAGED = """
WITH staged AS (
  SELECT id AS event_id, type AS event_type, actor.login AS actor_login,
         repo.name AS repo_name,
         CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS event_date,
         CAST(hour(created_at AT TIME ZONE 'UTC') AS BIGINT) AS event_hour,
         CAST(dayofweek(created_at AT TIME ZONE 'UTC') + 1 AS BIGINT) AS event_day_of_week
  FROM events_raw
  WHERE id IS NOT NULL AND type IS NOT NULL AND created_at IS NOT NULL
)
"""

DAILY_ACTIVITY_SQL = (
    _STAGED
    + """
, daily AS (
  SELECT event_date, count(*) AS total_events,
         count(DISTINCT actor_login) AS unique_actors, count(DISTINCT repo_name) AS unique_repos,
         count(*) FILTER (WHERE event_type = 'PushEvent') AS push_events,
         count(*) FILTER (WHERE event_type = 'PullRequestEvent') AS pr_events,
         count(*) FILTER (WHERE event_type = 'IssuesEvent') AS issue_events,
         count(*) FILTER (WHERE event_type = 'WatchEvent') AS watch_events,
         count(*) FILTER (WHERE event_type = 'ForkEvent') AS fork_events,
         count(*) FILTER (WHERE event_type = 'CreateEvent') AS create_events,
         count(*) FILTER (WHERE event_type = 'IssueCommentEvent') AS issue_comment_events,
         count(*) FILTER (WHERE event_type = 'PullRequestReviewEvent') AS pr_review_events
  FROM staged GROUP BY event_date
)
SELECT *, avg(total_events) OVER (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
          AS total_events_7d_avg
FROM daily ORDER BY event_date
"""
)

EVENT_TYPE_SUMMARY_SQL = (
    _STAGED
    + """
, by_type AS (
  SELECT event_type, count(*) AS event_count,
         count(DISTINCT actor_login) AS unique_actors, count(DISTINCT repo_name) AS unique_repos,
         min(event_date) AS first_seen_date, max(event_date) AS last_seen_date
  FROM staged GROUP BY event_type
)
SELECT *, CAST((event_count * 20000 + sum(event_count) OVER ())
               // (2 * sum(event_count) OVER ()) AS DOUBLE) / 100 AS pct_of_total
FROM by_type ORDER BY event_count DESC, event_type
"""
)

HOURLY_ACTIVITY_SQL = (
    _STAGED
    + """
SELECT event_hour, event_day_of_week, count(*) AS total_events,
       count(DISTINCT actor_login) AS unique_actors
FROM staged GROUP BY event_hour, event_day_of_week
ORDER BY event_day_of_week, event_hour
"""
)

TYPE_DISTRIBUTION_FEED_SQL = (
    _STAGED + "SELECT event_type, count(*) AS event_count FROM staged GROUP BY event_type"
)

ACTIVITY_TREND_FEED_SQL = (
    _STAGED
    + "SELECT event_date, count(*) AS total_events FROM staged GROUP BY event_date"
    + " ORDER BY event_date"
)
