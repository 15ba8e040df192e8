"""Activity analyses over staging rows: per type, repository, actor, organisation and week.

All are hash aggregations with partial aggregation before the shuffle. Where a ranking needs a
distinct count only for its winners (top repositories), the winners are found first from plain
counts and the distinct count is taken for those few keys alone, so the (repository, actor)
pairs of every other repository are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.calendar import week_start
from eventlens.operators.topk import top_k, top_k_per_group


def _rows():
    """Row count, repeats included."""
    return F.count(F.lit(1))

BOT_SUFFIX = "[bot]"


def daily_type_counts_long(staged: DataFrame) -> DataFrame:
    """Events and distinct actors per (event date, event type), for every type."""
    return staged.groupBy("event_date", "event_type").agg(
        _rows().alias("events"), F.count_distinct("actor_login").alias("actors")
    )


def in_date_range(staged: DataFrame, start: str, end: str) -> DataFrame:
    """Staging rows whose UTC event date lies in ``[start, end]``.

    The date bounds are also stated on ``created_at`` (as UTC instants), a plain column
    comparison that reaches the Parquet scan as pushed filters, so row groups outside the range
    are skipped even when the table is not partitioned by date. On the partitioned warehouse
    table the ``event_date`` bound prunes folders as well.
    """
    return _within(staged, [(date.fromisoformat(start), date.fromisoformat(end))])


def on_dates(staged: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Staging rows of the given UTC event dates.

    Runs of adjacent dates are stated as ranges, as in ``in_date_range``, so a single date from
    years ago does not make the scan read the years between.
    """
    runs: list[tuple[date, date]] = []
    for day in sorted(set(dates)):
        if runs and day - runs[-1][1] == timedelta(days=1):
            runs[-1] = (runs[-1][0], day)
        else:
            runs.append((day, day))
    return _within(staged, runs)


def _within(staged: DataFrame, ranges: list[tuple[date, date]]) -> DataFrame:
    def any_of(conditions: Iterable[Column]) -> Column:
        return reduce(or_, conditions, F.lit(False))

    start_of = lambda day: F.timestamp_micros(F.lit(_utc_micros(day)))
    # Two filters, since only one that is wholly about stored columns reaches the scan.
    return staged.where(any_of(F.col("event_date").between(F.lit(a), F.lit(b)) for a, b in ranges)).where(
        any_of(
            (F.col("created_at") >= start_of(a)) & (F.col("created_at") < start_of(b + timedelta(days=1)))
            for a, b in ranges
        )
    )


def _utc_micros(day: date) -> int:
    return (day - date(1970, 1, 1)).days * 86_400_000_000


def repo_daily_activity(staged: DataFrame) -> DataFrame:
    """Per (repository name, event date): events, distinct actors, pushes and stars."""
    return (
        staged.where(F.col("repo_name").isNotNull())
        .groupBy("repo_name", "event_date")
        .agg(
            _rows().alias("events"),
            F.count_distinct("actor_login").alias("actors"),
            F.count_if(F.col("event_type") == "PushEvent").alias("pushes"),
            F.count_if(F.col("event_type") == "WatchEvent").alias("stars"),
        )
    )


def actor_daily_activity(staged: DataFrame) -> DataFrame:
    """Per (actor login, event date): events, distinct repositories and distinct event types."""
    return (
        staged.where(F.col("actor_login").isNotNull())
        .groupBy("actor_login", "event_date")
        .agg(
            _rows().alias("events"),
            F.count_distinct("repo_name").alias("repos"),
            F.count_distinct("event_type").alias("types"),
        )
    )


def org_activity_summary(staged: DataFrame) -> DataFrame:
    """Per organisation over all history: events, distinct actors, repositories and days."""
    return (
        staged.where(F.col("org_login").isNotNull())
        .groupBy("org_login")
        .agg(
            _rows().alias("events"),
            F.count_distinct("actor_login").alias("actors"),
            F.count_distinct("repo_name").alias("repos"),
            F.count_distinct("event_date").alias("active_days"),
            F.min("event_date").alias("first_seen"),
            F.max("event_date").alias("last_seen"),
        )
    )


def top_repos_by_events(staged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` repositories with the most events (ties by name), with distinct actors."""
    with_repo = staged.where(F.col("repo_name").isNotNull())
    counts = with_repo.groupBy("repo_name").agg(_rows().alias("events"))
    best = top_k(counts, [F.desc("events"), F.asc("repo_name")], k)
    # ``best`` holds at most k rows, so broadcasting it is bounded by k.
    actors = (
        with_repo.join(F.broadcast(best.select("repo_name")), "repo_name", "left_semi")
        .groupBy("repo_name")
        .agg(F.count_distinct("actor_login").alias("actors"))
    )
    return (
        best.join(F.broadcast(actors), "repo_name", "left")
        .select("rank", "repo_name", "events", F.coalesce("actors", F.lit(0)).alias("actors"))
        .orderBy("rank")
    )


def top_repos_per_type(staged: DataFrame, k: int = 5) -> DataFrame:
    """For each event type, the ``k`` repositories with the most events of it (ties by name)."""
    counts = (
        staged.where(F.col("repo_name").isNotNull())
        .groupBy("event_type", "repo_name")
        .agg(_rows().alias("events"))
    )
    ranked = top_k_per_group(counts, ["event_type"], [F.desc("events"), F.asc("repo_name")], k)
    return ranked.select("event_type", "rank", "repo_name", "events")


def new_actors_daily(staged: DataFrame) -> DataFrame:
    """Per event date: distinct active logins, logins seen for the first time, and the rest."""
    with_login = staged.where(F.col("actor_login").isNotNull())
    active = with_login.groupBy("event_date").agg(
        F.count_distinct("actor_login").alias("active_actors")
    )
    first_days = (
        with_login.groupBy("actor_login")
        .agg(F.min("event_date").alias("event_date"))
        .groupBy("event_date")
        .agg(_rows().alias("new_actors"))
    )
    # Both sides hold one row per day.
    return (
        active.join(first_days, "event_date", "left")
        .select(
            "event_date",
            "active_actors",
            F.coalesce("new_actors", F.lit(0)).alias("new_actors"),
        )
        .withColumn("returning_actors", F.col("active_actors") - F.col("new_actors"))
        .orderBy("event_date")
    )


def hour_weekday_by_type(staged: DataFrame) -> DataFrame:
    """Hour-by-weekday cells split by event type, with events and distinct actors."""
    return staged.groupBy("event_type", "event_hour", "event_day_of_week").agg(
        _rows().alias("total_events"), F.count_distinct("actor_login").alias("unique_actors")
    )


def is_automated(login: Column) -> Column:
    """Logins of automation accounts end with ``[bot]`` (exact case); null is not automated."""
    return F.coalesce(login.endswith(BOT_SUFFIX), F.lit(False))


def bot_activity_share(staged: DataFrame) -> DataFrame:
    """Per event date: events, events by automation accounts, their distinct logins, share."""
    bot = is_automated(F.col("actor_login"))
    return (
        staged.groupBy("event_date")
        .agg(
            _rows().alias("total_events"),
            F.count_if(bot).alias("bot_events"),
            F.count_distinct(F.when(bot, F.col("actor_login"))).alias("bot_actors"),
        )
        .withColumn("bot_share", F.col("bot_events") / F.col("total_events"))
        .orderBy("event_date")
    )


def weekly_activity(staged: DataFrame) -> DataFrame:
    """Per week starting on Monday: events, distinct actors, repositories and active days."""
    return (
        staged.groupBy(week_start("event_date").alias("week_start"))
        .agg(
            _rows().alias("total_events"),
            F.count_distinct("actor_login").alias("unique_actors"),
            F.count_distinct("repo_name").alias("unique_repos"),
            F.count_distinct("event_date").alias("active_days"),
        )
        .orderBy("week_start")
    )


def type_share_weekly(staged: DataFrame) -> DataFrame:
    """Per week starting on Monday and event type: events and the type's share of the week's
    events, to see how the type mix moves over time."""
    per_type = staged.groupBy(week_start("event_date").alias("week_start"), "event_type").agg(
        _rows().alias("events")
    )
    # A week holds one row per type, so this window is small.
    week_total = F.sum("events").over(Window.partitionBy("week_start"))
    return per_type.withColumn("share", F.col("events") / week_total).orderBy(
        "week_start", F.desc("events"), "event_type"
    )


def actor_breadth_top(staged: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` logins that touched the most distinct repositories (ties: more events, then
    login)."""
    per_actor = (
        staged.where(F.col("actor_login").isNotNull() & F.col("repo_name").isNotNull())
        .groupBy("actor_login")
        .agg(F.count_distinct("repo_name").alias("repos"), _rows().alias("events"))
    )
    best = top_k(per_actor, [F.desc("repos"), F.desc("events"), F.asc("actor_login")], k)
    return best.select("rank", "actor_login", "repos", "events").orderBy("rank")


# Reference SQL (DuckDB dialect) over a view named events_raw, used by the tests.
STAGED_CTE = """
WITH staged AS (
  SELECT id AS event_id, type AS event_type, actor.id AS actor_id, actor.login AS actor_login,
         repo.id AS repo_id, repo.name AS repo_name, org.login AS org_login, created_at, payload,
         load_date, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS event_date,
         CAST(hour(created_at AT TIME ZONE 'UTC') AS BIGINT) AS event_hour,
         CAST(dayofweek(created_at AT TIME ZONE 'UTC') + 1 AS BIGINT) AS event_day_of_week
  FROM events_raw
  WHERE id IS NOT NULL AND type IS NOT NULL AND created_at IS NOT NULL
)
"""

DAILY_TYPE_COUNTS_LONG_SQL = STAGED_CTE + """
SELECT event_date, event_type, count(*) AS events, count(DISTINCT actor_login) AS actors
FROM staged GROUP BY event_date, event_type
"""

REPO_DAILY_ACTIVITY_SQL = STAGED_CTE + """
SELECT repo_name, event_date, count(*) AS events, count(DISTINCT actor_login) AS actors,
       count(*) FILTER (WHERE event_type = 'PushEvent') AS pushes,
       count(*) FILTER (WHERE event_type = 'WatchEvent') AS stars
FROM staged WHERE repo_name IS NOT NULL GROUP BY repo_name, event_date
"""

ACTOR_DAILY_ACTIVITY_SQL = STAGED_CTE + """
SELECT actor_login, event_date, count(*) AS events, count(DISTINCT repo_name) AS repos,
       count(DISTINCT event_type) AS types
FROM staged WHERE actor_login IS NOT NULL GROUP BY actor_login, event_date
"""

ORG_ACTIVITY_SUMMARY_SQL = STAGED_CTE + """
SELECT org_login, count(*) AS events, count(DISTINCT actor_login) AS actors,
       count(DISTINCT repo_name) AS repos, count(DISTINCT event_date) AS active_days,
       min(event_date) AS first_seen, max(event_date) AS last_seen
FROM staged WHERE org_login IS NOT NULL GROUP BY org_login
"""

TOP_REPOS_BY_EVENTS_SQL = STAGED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, repo_name COLLATE "C") AS BIGINT) AS rank,
       repo_name, count(*) AS events, count(DISTINCT actor_login) AS actors
FROM staged WHERE repo_name IS NOT NULL GROUP BY repo_name
ORDER BY rank LIMIT 10
"""

TOP_REPOS_PER_TYPE_SQL = STAGED_CTE + """
SELECT event_type, rank, repo_name, events FROM (
  SELECT event_type, repo_name, count(*) AS events,
         CAST(row_number() OVER (PARTITION BY event_type
                                 ORDER BY count(*) DESC, repo_name COLLATE "C") AS BIGINT) AS rank
  FROM staged WHERE repo_name IS NOT NULL GROUP BY event_type, repo_name
) WHERE rank <= 5
"""

NEW_ACTORS_DAILY_SQL = STAGED_CTE + """
, firsts AS (
  SELECT actor_login, min(event_date) AS first_date FROM staged
  WHERE actor_login IS NOT NULL GROUP BY actor_login
), active AS (
  SELECT event_date, count(DISTINCT actor_login) AS active_actors FROM staged
  WHERE actor_login IS NOT NULL GROUP BY event_date
), fresh AS (
  SELECT first_date AS event_date, count(*) AS new_actors FROM firsts GROUP BY first_date
)
SELECT a.event_date, a.active_actors, coalesce(f.new_actors, 0) AS new_actors,
       a.active_actors - coalesce(f.new_actors, 0) AS returning_actors
FROM active a LEFT JOIN fresh f USING (event_date) ORDER BY event_date
"""

HOUR_WEEKDAY_BY_TYPE_SQL = STAGED_CTE + """
SELECT event_type, event_hour, event_day_of_week, count(*) AS total_events,
       count(DISTINCT actor_login) AS unique_actors
FROM staged GROUP BY event_type, event_hour, event_day_of_week
"""

BOT_ACTIVITY_SHARE_SQL = STAGED_CTE + """
SELECT event_date, count(*) AS total_events,
       count(*) FILTER (WHERE actor_login LIKE '%[bot]') AS bot_events,
       count(DISTINCT actor_login) FILTER (WHERE actor_login LIKE '%[bot]') AS bot_actors,
       CAST(count(*) FILTER (WHERE actor_login LIKE '%[bot]') AS DOUBLE) / count(*) AS bot_share
FROM staged GROUP BY event_date ORDER BY event_date
"""

WEEKLY_ACTIVITY_SQL = STAGED_CTE + """
SELECT CAST(event_date - CAST((dayofweek(event_date) + 6) % 7 AS INTEGER) AS DATE) AS week_start,
       count(*) AS total_events, count(DISTINCT actor_login) AS unique_actors,
       count(DISTINCT repo_name) AS unique_repos, count(DISTINCT event_date) AS active_days
FROM staged GROUP BY 1 ORDER BY 1
"""

ACTOR_BREADTH_TOP_SQL = STAGED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT repo_name) DESC, count(*) DESC,
                               actor_login COLLATE "C") AS BIGINT) AS rank,
       actor_login, count(DISTINCT repo_name) AS repos, count(*) AS events
FROM staged WHERE actor_login IS NOT NULL AND repo_name IS NOT NULL GROUP BY actor_login
ORDER BY rank LIMIT 20
"""

TYPE_SHARE_WEEKLY_SQL = STAGED_CTE + """
, weekly AS (
  SELECT CAST(event_date - CAST((dayofweek(event_date) + 6) % 7 AS INTEGER) AS DATE)
           AS week_start, event_type, count(*) AS events
  FROM staged GROUP BY 1, 2
)
SELECT week_start, event_type, events,
       CAST(events AS DOUBLE) / sum(events) OVER (PARTITION BY week_start) AS share
FROM weekly ORDER BY week_start, events DESC, event_type
"""

DAILY_ACTIVITY_RANGE_SQL = STAGED_CTE + """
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
  FROM staged WHERE event_date BETWEEN DATE '2026-10-01' AND DATE '2026-10-30'
  GROUP BY event_date
)
SELECT *, avg(total_events) OVER (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
          AS total_events_7d_avg
FROM daily ORDER BY event_date
"""
