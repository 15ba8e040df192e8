"""How pull requests move: time from opening to merge, and the backlog of open ones.

A pull request is a (repository id, number) pair, so renaming a repository splits none. Input is
staging with the raw ``payload`` text kept. Repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.calendar import utc_date
from eventlens.functions.payload import (
    boolean_field,
    integer_field,
    parsed,
    string_field,
    with_parsed_payload,
)
from eventlens.operators.asof import with_next

MICROS_PER_SECOND = 1_000_000


def pull_request_steps(staged: DataFrame) -> DataFrame:
    """One row per pull request event with a repository and an integer number in its payload."""
    v = parsed()
    events = staged.where((F.col("event_type") == "PullRequestEvent") & F.col("repo_id").isNotNull())
    return (
        with_parsed_payload(events)
        .select(
            "repo_id",
            integer_field(v, "$.number").alias("number"),
            "actor_id",
            "created_at",
            "event_date",
            string_field(v, "$.action").alias("action"),
            F.coalesce(boolean_field(v, "$.pull_request.merged"), F.lit(False)).alias("merged"),
        )
        .where(F.col("number").isNotNull())
    )


def opened_pull_requests(staged: DataFrame) -> DataFrame:
    """One row per pull request with an opening: ``opened_at``, who opened it (``opener_id``, the
    smallest of several at that time) and ``merged_at``, its first merge after that, or null."""
    opens = F.col("action") == "opened"
    merges = (F.col("action") == "closed") & F.col("merged")
    times = (
        pull_request_steps(staged)
        .where(opens | merges)
        .groupBy("repo_id", "number", "created_at")
        .agg(
            F.bool_or(opens).alias("opens"),
            F.bool_or(merges).alias("merges"),
            F.min(F.when(opens, F.col("actor_id"))).alias("opener"),
        )
    )
    one = Window.partitionBy("repo_id", "number")
    since = F.col("created_at") >= F.col("opened_at")
    return (
        times.withColumn("opened_at", F.min(F.when(F.col("opens"), F.col("created_at"))).over(one))
        .where(since)
        .groupBy("repo_id", "number", "opened_at")
        .agg(
            F.min(F.when(F.col("created_at") == F.col("opened_at"), F.col("opener"))).alias("opener_id"),
            F.min(F.when(F.col("merges"), F.col("created_at"))).alias("merged_at"),
        )
    )


def merge_latency(staged: DataFrame) -> DataFrame:
    """Per repository and UTC day of merging: pull requests merged, and the mean, median and
    longest time in seconds from their first opening to their first merge after it."""
    merged = opened_pull_requests(staged).where(F.col("merged_at").isNotNull())
    micros = F.unix_micros("merged_at") - F.unix_micros("opened_at")
    return (
        merged.select(
            "repo_id",
            utc_date("merged_at").alias("merge_date"),
            (micros / F.lit(MICROS_PER_SECOND)).alias("seconds"),
        )
        .groupBy("repo_id", "merge_date")
        .agg(
            F.count(F.lit(1)).alias("merged_prs"),
            F.avg("seconds").alias("avg_seconds"),
            F.median("seconds").alias("median_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def backlog_daily(staged: DataFrame) -> DataFrame:
    """Per repository and day: pull requests open at the end of the day, and since when the
    oldest of them is known.

    Days run from the repository's first opening, reopening or close to the last day on which any
    repository has one. Of events at the same time a close counts as the last.

    Each pull request becomes spans of days on which it is open. Equal spans of a repository are
    counted before they are spread over their days, so what is spread is bounded by the calendar
    and not by the number of pull requests.
    """
    closes = (F.col("action") == "closed").alias("closes")
    steps = pull_request_steps(staged).where(F.col("action").isin("opened", "reopened", "closed"))
    # Checkpointed, as the last day is looked up before the spans are built.
    days = (
        steps.groupBy("repo_id", "number", "event_date")
        .agg(
            F.max(F.struct("created_at", closes)).alias("latest"),
            F.min("created_at").alias("first_at"),
        )
        .checkpoint()
    )
    last_day = F.lit(days.agg(F.max("event_date")).first()[0]).cast("date")
    one = Window.partitionBy("repo_id", "number")
    next_day = F.lead("event_date").over(one.orderBy("event_date"))
    open_spans = (
        days.select(
            "repo_id",
            F.col("event_date").alias("first_day"),
            F.coalesce(F.date_sub(next_day, 1), last_day).alias("last_day"),
            F.min("first_at").over(one).alias("since"),
            F.col("latest.closes").alias("closed"),
        )
        .where(~F.col("closed"))
        .groupBy("repo_id", "first_day", "last_day")
        .agg(F.count(F.lit(1)).alias("open_prs"), F.min("since").alias("since"))
    )
    # A span without open pull requests over all days of a repository gives every day a row.
    calendar = days.groupBy("repo_id").agg(F.min("event_date").alias("first_day")).select(
        "repo_id",
        "first_day",
        last_day.alias("last_day"),
        F.lit(0).cast("long").alias("open_prs"),
        F.lit(None).cast("timestamp").alias("since"),
    )
    return (
        open_spans.unionByName(calendar)
        .select("repo_id", F.explode(F.sequence("first_day", "last_day")).alias("day"), "open_prs", "since")
        .groupBy("repo_id", "day")
        .agg(F.sum("open_prs").alias("open_prs"), F.min("since").alias("oldest_since"))
    )


def release_contents(pulls: DataFrame, staged: DataFrame) -> DataFrame:
    """For each merged pull request, the first release of its repository at or after the merge,
    with the release's tag; null where none has followed yet.

    Releases of a repository at the same time are one, which takes their smallest readable tag.
    """
    merges = (F.col("action") == "closed") & F.col("merged")
    merged = (
        pull_request_steps(pulls).where(merges).groupBy("repo_id", "number").agg(F.min("created_at").alias("merged_at"))
    )
    released = staged.where((F.col("event_type") == "ReleaseEvent") & F.col("repo_id").isNotNull())
    releases = (
        with_parsed_payload(released)
        .groupBy("repo_id", F.col("created_at").alias("released_at"))
        .agg(F.min(string_field(parsed(), "$.release.tag_name")).alias("tag_name"))
    )
    found = with_next(merged, "merged_at", releases, "released_at", "repo_id", "release")
    return found.select("repo_id", "number", "merged_at", "release.released_at", "release.tag_name")


def board_states(staged: DataFrame) -> DataFrame:
    """What some events say about the state of each pull request: ``latest``, the time of its last
    opening, reopening or close and whether that closed it, and ``merged_at``, its first merge.

    Summaries of several parts of the events, in any order and with repeats, combine into that of
    all events by the largest ``latest`` and the smallest ``merged_at``.
    """
    closes = F.col("action") == "closed"
    return (
        pull_request_steps(staged)
        .where(F.col("action").isin("opened", "reopened", "closed"))
        .groupBy("repo_id", "number")
        .agg(
            F.max(F.struct("created_at", closes.alias("closes"))).alias("latest"),
            F.min(F.when(closes & F.col("merged"), F.col("created_at"))).alias("merged_at"),
        )
    )


def pull_request_reviews(staged: DataFrame) -> DataFrame:
    """(repo_id, number, event_id) of each review event, repeats included."""
    events = staged.where((F.col("event_type") == "PullRequestReviewEvent") & F.col("repo_id").isNotNull())
    number = integer_field(parsed(), "$.pull_request.number")
    reviews = with_parsed_payload(events).select("repo_id", number.alias("number"), "event_id")
    return reviews.where(F.col("number").isNotNull())


def pull_request_board(states: DataFrame, reviews: DataFrame) -> DataFrame:
    """The current state of each pull request, since when it holds, and its number of reviews.

    ``states`` holds ``board_states`` of all parts of the events, ``reviews`` the number of new
    reviews in each part. A merged pull request stays merged whatever follows.
    """
    current = states.groupBy("repo_id", "number").agg(
        F.max("latest").alias("latest"), F.min("merged_at").alias("merged_at")
    )
    counted = reviews.groupBy("repo_id", "number").agg(F.sum("reviews").alias("reviews"))
    merged = F.col("merged_at").isNotNull()
    state = F.when(merged, "merged").when(F.col("latest.closes"), "closed").otherwise("open")
    return current.join(counted, ["repo_id", "number"], "left").select(
        "repo_id",
        "number",
        state.alias("state"),
        F.coalesce("merged_at", "latest.created_at").alias("state_since"),
        F.coalesce("reviews", F.lit(0)).alias("reviews"),
    )


# Reference SQL (DuckDB dialect) over a view named pull_events, used by the tests.
_STEPS_CTE = """
WITH parsed AS (
  SELECT repo.id AS repo_id, created_at, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS event_date,
         CASE WHEN json_valid(payload) THEN payload END AS p
  FROM pull_events
  WHERE id IS NOT NULL AND type = 'PullRequestEvent' AND created_at IS NOT NULL
    AND repo.id IS NOT NULL
), steps AS (
  SELECT repo_id, created_at, event_date, CAST(json_extract(p, '$.number') AS BIGINT) AS number,
         json_extract_string(p, '$.action') AS action,
         coalesce(json_extract_string(p, '$.pull_request.merged') = 'true', false) AS merged
  FROM parsed WHERE json_type(p, '$.number') IN ('UBIGINT', 'BIGINT')
)
"""

MERGE_LATENCY_SQL = _STEPS_CTE + """
, opened AS (
  SELECT repo_id, number, min(created_at) AS opened_at
  FROM steps WHERE action = 'opened' GROUP BY ALL
), merged AS (
  SELECT repo_id, number, opened_at, min(s.created_at) AS merged_at
  FROM opened JOIN steps s USING (repo_id, number)
  WHERE action = 'closed' AND merged AND s.created_at >= opened_at GROUP BY ALL
), latency AS (
  SELECT repo_id, CAST(merged_at AT TIME ZONE 'UTC' AS DATE) AS merge_date,
         (epoch_us(merged_at) - epoch_us(opened_at)) / 1e6 AS seconds
  FROM merged
)
SELECT repo_id, merge_date, count(*) AS merged_prs, avg(seconds) AS avg_seconds,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM latency GROUP BY ALL
"""

BACKLOG_DAILY_SQL = _STEPS_CTE + """
, counted AS (
  SELECT * FROM steps WHERE action IN ('opened', 'reopened', 'closed')
), calendar AS (
  SELECT repo_id, CAST(unnest(generate_series(
           min(event_date), (SELECT max(event_date) FROM counted), INTERVAL 1 DAY)) AS DATE) AS day
  FROM counted GROUP BY repo_id
), at_day_end AS (
  SELECT c.repo_id, c.day, s.number, min(s.created_at) AS since,
         arg_max(s.action = 'closed', (s.created_at, s.action = 'closed')) AS closed
  FROM calendar c JOIN counted s ON s.repo_id = c.repo_id AND s.event_date <= c.day
  GROUP BY ALL
)
SELECT repo_id, day, count(*) FILTER (WHERE NOT closed) AS open_prs,
       min(since) FILTER (WHERE NOT closed) AS oldest_since
FROM at_day_end GROUP BY ALL
"""

# Over views named pull_events and events_raw.
RELEASE_CONTENTS_SQL = _STEPS_CTE + """
, merges AS (
  SELECT repo_id, number, min(created_at) AS merged_at
  FROM steps WHERE action = 'closed' AND merged GROUP BY ALL
), releases AS (
  SELECT repo.id AS repo_id, created_at AS released_at,
         min(CASE WHEN json_valid(payload) AND json_type(payload, '$.release.tag_name') = 'VARCHAR'
                  THEN json_extract_string(payload, '$.release.tag_name') END) AS tag_name
  FROM events_raw
  WHERE id IS NOT NULL AND type = 'ReleaseEvent' AND created_at IS NOT NULL AND repo.id IS NOT NULL
  GROUP BY ALL
)
SELECT m.repo_id, m.number, m.merged_at, r.released_at, r.tag_name
FROM merges m ASOF LEFT JOIN releases r ON m.repo_id = r.repo_id AND m.merged_at <= r.released_at
"""

PULL_REQUEST_BOARD_SQL = _STEPS_CTE + """
, states AS (
  SELECT repo_id, number,
         max({'at': created_at, 'closes': action = 'closed'}) AS latest,
         min(created_at) FILTER (WHERE action = 'closed' AND merged) AS merged_at
  FROM steps WHERE action IN ('opened', 'reopened', 'closed') GROUP BY ALL
), reviewed AS (
  SELECT repo.id AS repo_id, id,
         CASE WHEN json_valid(payload) AND json_type(payload, '$.pull_request.number') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(payload, '$.pull_request.number') AS BIGINT) END AS number
  FROM pull_events
  WHERE id IS NOT NULL AND type = 'PullRequestReviewEvent' AND created_at IS NOT NULL
), reviews AS (
  SELECT repo_id, number, count(DISTINCT id) AS reviews FROM reviewed GROUP BY ALL
)
SELECT repo_id, number,
       CASE WHEN merged_at IS NOT NULL THEN 'merged' WHEN latest.closes THEN 'closed' ELSE 'open' END AS state,
       coalesce(merged_at, latest.at) AS state_since, coalesce(reviews, 0) AS reviews
FROM states LEFT JOIN reviews USING (repo_id, number)
"""
