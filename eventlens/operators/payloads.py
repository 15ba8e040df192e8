"""Reports that read fields inside event payloads.

Input is staging with the raw ``payload`` text kept (``stage_events(raw, extra=("payload",))``).
Each report first narrows to its event types, so only those payloads are parsed; each payload is
parsed once into a VARIANT and its fields are read from that. Missing, null, mistyped or
unparseable fields read as null (or count as zero where a sum is asked for).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.payload import (
    boolean_field,
    integer_field,
    parsed,
    string_field,
    with_parsed_payload,
)


def _rows():
    """Row count, repeats included."""
    return F.count(F.lit(1))



def _of_type(staged: DataFrame, *kinds: str) -> DataFrame:
    """Rows of the given types, with their payload parsed once into a variant column."""
    return with_parsed_payload(staged.where(F.col("event_type").isin(list(kinds))))


def push_commits_daily(staged: DataFrame) -> DataFrame:
    """Per event date: pushes, commits and distinct commits pushed, and pushing actors."""
    v = parsed()
    pushes = _of_type(staged, "PushEvent").select(
        "event_date",
        "actor_login",
        F.coalesce(integer_field(v, "$.size"), F.lit(0)).alias("size"),
        F.coalesce(integer_field(v, "$.distinct_size"), F.lit(0)).alias("distinct_size"),
    )
    return (
        pushes.groupBy("event_date")
        .agg(
            _rows().alias("pushes"),
            F.sum("size").alias("commits"),
            F.sum("distinct_size").alias("distinct_commits"),
            F.count_distinct("actor_login").alias("pushers"),
        )
        .orderBy("event_date")
    )


def pull_request_outcomes_daily(staged: DataFrame) -> DataFrame:
    """Per event date: pull requests opened, reopened, closed, closed as merged, and others."""
    v = parsed()
    prs = _of_type(staged, "PullRequestEvent").select(
        "event_date",
        string_field(v, "$.action").alias("action"),
        boolean_field(v, "$.pull_request.merged").alias("merged"),
    )
    action = F.col("action")
    known = action.isin("opened", "reopened", "closed")
    return (
        prs.groupBy("event_date")
        .agg(
            _rows().alias("rows"),
            F.count_if(action == "opened").alias("opened"),
            F.count_if(action == "reopened").alias("reopened"),
            F.count_if(action == "closed").alias("closed"),
            F.count_if((action == "closed") & F.coalesce(F.col("merged"), F.lit(False))).alias(
                "merged"
            ),
            F.count_if(~F.coalesce(known, F.lit(False))).alias("other"),
        )
        .orderBy("event_date")
    )


def review_states_daily(staged: DataFrame) -> DataFrame:
    """Pull request reviews per (event date, review state); an unknown state is its own group."""
    v = parsed()
    reviews = _of_type(staged, "PullRequestReviewEvent").select(
        "event_date", "actor_login", string_field(v, "$.review.state").alias("review_state")
    )
    return reviews.groupBy("event_date", "review_state").agg(
        _rows().alias("reviews"), F.count_distinct("actor_login").alias("reviewers")
    )


def ref_changes_daily(staged: DataFrame) -> DataFrame:
    """Branches, tags and repositories created and deleted per (date, type, ref type)."""
    v = parsed()
    changes = _of_type(staged, "CreateEvent", "DeleteEvent").select(
        "event_date", "event_type", "repo_name", string_field(v, "$.ref_type").alias("ref_type")
    )
    return changes.groupBy("event_date", "event_type", "ref_type").agg(
        _rows().alias("changes"), F.count_distinct("repo_name").alias("repos")
    )


def repo_fork_counts(staged: DataFrame) -> DataFrame:
    """Per forked repository id: forks, distinct forks, distinct forkers, first and last fork."""
    v = parsed()
    forks = _of_type(staged, "ForkEvent").where(F.col("repo_id").isNotNull())
    forks = forks.select(
        "repo_id", "actor_login", "created_at", integer_field(v, "$.forkee.id").alias("forkee_id")
    )
    return forks.groupBy("repo_id").agg(
        _rows().alias("forks"),
        F.count_distinct("forkee_id").alias("distinct_forks"),
        F.count_distinct("actor_login").alias("forkers"),
        F.min("created_at").alias("first_fork"),
        F.max("created_at").alias("last_fork"),
    )


def releases_per_repo(staged: DataFrame) -> DataFrame:
    """Per repository: releases, distinct tags, and the tag of the latest release."""
    v = parsed()
    releases = _of_type(staged, "ReleaseEvent").where(F.col("repo_name").isNotNull())
    releases = releases.select(
        "repo_name", "created_at", string_field(v, "$.release.tag_name").alias("tag")
    )
    # The latest release: greatest created_at, ties to the greatest tag (nulls lowest).
    latest = F.max(F.struct("created_at", "tag"))
    return (
        releases.groupBy("repo_name")
        .agg(
            _rows().alias("releases"),
            F.count_distinct("tag").alias("distinct_tags"),
            latest.alias("latest"),
        )
        .select(
            "repo_name",
            "releases",
            "distinct_tags",
            F.col("latest.tag").alias("latest_tag"),
            F.col("latest.created_at").alias("latest_at"),
        )
    )


def payload_fields_extract(staged: DataFrame) -> DataFrame:
    """Commonly used payload fields of every staged event as typed columns."""
    v = parsed()
    return with_parsed_payload(staged).select(
        "event_id",
        "event_type",
        string_field(v, "$.action").alias("action"),
        string_field(v, "$.ref").alias("ref"),
        string_field(v, "$.ref_type").alias("ref_type"),
        integer_field(v, "$.size").alias("push_size"),
        F.coalesce(
            integer_field(v, "$.number"),
            integer_field(v, "$.pull_request.number"),
            integer_field(v, "$.issue.number"),
        ).alias("pr_number"),
        boolean_field(v, "$.pull_request.merged").alias("merged"),
        integer_field(v, "$.forkee.id").alias("forkee_id"),
    )


def payload_validity(staged: DataFrame) -> DataFrame:
    """Per event type: rows, and how many payloads are null, invalid JSON or valid."""
    payload = F.col("payload")
    valid = parsed().isNotNull()
    return with_parsed_payload(staged).groupBy("event_type").agg(
        _rows().alias("rows"),
        F.count_if(payload.isNull()).alias("null_payload"),
        F.count_if(payload.isNotNull() & ~valid).alias("invalid_payload"),
        F.count_if(valid).alias("valid_payload"),
    )


# Reference SQL (DuckDB dialect) over a view named events_raw, used by the tests. An integer
# field is one whose JSON type is an integer; a text field one whose JSON type is a string.
_PAYLOAD_CTE = """
WITH staged AS (
  SELECT id AS event_id, type AS event_type, actor.login AS actor_login, repo.id AS repo_id,
         repo.name AS repo_name, created_at,
         CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS event_date,
         CASE WHEN json_valid(payload) THEN payload END AS p, payload
  FROM events_raw
  WHERE id IS NOT NULL AND type IS NOT NULL AND created_at IS NOT NULL
)
"""


def _int(path: str) -> str:
    return (
        f"CASE WHEN json_type(p, '{path}') IN ('UBIGINT', 'BIGINT') "
        f"THEN CAST(json_extract(p, '{path}') AS BIGINT) END"
    )


def _str(path: str) -> str:
    return f"CASE WHEN json_type(p, '{path}') = 'VARCHAR' THEN json_extract_string(p, '{path}') END"


def _bool(path: str) -> str:
    return (
        f"CASE WHEN json_type(p, '{path}') = 'BOOLEAN' "
        f"THEN CAST(json_extract(p, '{path}') AS BOOLEAN) END"
    )


PUSH_COMMITS_DAILY_SQL = _PAYLOAD_CTE + f"""
SELECT event_date, count(*) AS pushes,
       CAST(sum(coalesce({_int('$.size')}, 0)) AS BIGINT) AS commits,
       CAST(sum(coalesce({_int('$.distinct_size')}, 0)) AS BIGINT) AS distinct_commits,
       count(DISTINCT actor_login) AS pushers
FROM staged WHERE event_type = 'PushEvent' GROUP BY event_date ORDER BY event_date
"""

PULL_REQUEST_OUTCOMES_DAILY_SQL = _PAYLOAD_CTE + f"""
, prs AS (
  SELECT event_date, {_str('$.action')} AS action, {_bool('$.pull_request.merged')} AS merged
  FROM staged WHERE event_type = 'PullRequestEvent'
)
SELECT event_date, count(*) AS rows,
       count(*) FILTER (WHERE action = 'opened') AS opened,
       count(*) FILTER (WHERE action = 'reopened') AS reopened,
       count(*) FILTER (WHERE action = 'closed') AS closed,
       count(*) FILTER (WHERE action = 'closed' AND merged) AS merged,
       count(*) FILTER (WHERE action IS NULL OR action NOT IN ('opened', 'reopened', 'closed'))
         AS other
FROM prs GROUP BY event_date ORDER BY event_date
"""

REVIEW_STATES_DAILY_SQL = _PAYLOAD_CTE + f"""
SELECT event_date, {_str('$.review.state')} AS review_state, count(*) AS reviews,
       count(DISTINCT actor_login) AS reviewers
FROM staged WHERE event_type = 'PullRequestReviewEvent' GROUP BY 1, 2
"""

REF_CHANGES_DAILY_SQL = _PAYLOAD_CTE + f"""
SELECT event_date, event_type, {_str('$.ref_type')} AS ref_type, count(*) AS changes,
       count(DISTINCT repo_name) AS repos
FROM staged WHERE event_type IN ('CreateEvent', 'DeleteEvent') GROUP BY 1, 2, 3
"""

REPO_FORK_COUNTS_SQL = _PAYLOAD_CTE + f"""
SELECT repo_id, count(*) AS forks, count(DISTINCT {_int('$.forkee.id')}) AS distinct_forks,
       count(DISTINCT actor_login) AS forkers, min(created_at) AS first_fork,
       max(created_at) AS last_fork
FROM staged WHERE event_type = 'ForkEvent' AND repo_id IS NOT NULL GROUP BY repo_id
"""

RELEASES_PER_REPO_SQL = _PAYLOAD_CTE + f"""
, rel AS (
  SELECT repo_name, created_at, {_str('$.release.tag_name')} AS tag
  FROM staged WHERE event_type = 'ReleaseEvent' AND repo_name IS NOT NULL
)
SELECT repo_name, count(*) AS releases, count(DISTINCT tag) AS distinct_tags,
       first(tag ORDER BY created_at DESC, tag DESC NULLS LAST) AS latest_tag,
       max(created_at) AS latest_at
FROM rel GROUP BY repo_name
"""

PAYLOAD_FIELDS_EXTRACT_SQL = _PAYLOAD_CTE + f"""
SELECT event_id, event_type, {_str('$.action')} AS action, {_str('$.ref')} AS ref,
       {_str('$.ref_type')} AS ref_type, {_int('$.size')} AS push_size,
       coalesce({_int('$.number')}, {_int('$.pull_request.number')}, {_int('$.issue.number')})
         AS pr_number,
       {_bool('$.pull_request.merged')} AS merged, {_int('$.forkee.id')} AS forkee_id
FROM staged
"""

PAYLOAD_VALIDITY_SQL = _PAYLOAD_CTE + """
SELECT event_type, count(*) AS rows, count(*) FILTER (WHERE payload IS NULL) AS null_payload,
       count(*) FILTER (WHERE payload IS NOT NULL AND p IS NULL) AS invalid_payload,
       count(*) FILTER (WHERE p IS NOT NULL) AS valid_payload
FROM staged GROUP BY event_type
"""
