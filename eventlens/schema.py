"""Table schemas and the event-type vocabulary."""

from __future__ import annotations

from pyspark.sql import types as T

ACTOR = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("display_login", T.StringType()),
        T.StructField("gravatar_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("avatar_url", T.StringType()),
    ]
)

REPO = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

ORG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("gravatar_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("avatar_url", T.StringType()),
    ]
)

# One event as it appears in an archive line and in the raw table. Every field is nullable;
# the payload's shape depends on the event type, so it is kept as JSON text.
RAW_EVENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("actor", ACTOR),
        T.StructField("repo", REPO),
        T.StructField("org", ORG),
        T.StructField("payload", T.StringType()),
        T.StructField("public", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_EVENT.fields]

# The raw table adds the daily batch that loaded each row.
RAW_TABLE = T.StructType(RAW_EVENT.fields + [T.StructField("load_date", T.DateType())])

STAGING_COLUMNS = [
    "event_id",
    "event_type",
    "actor_id",
    "actor_login",
    "repo_id",
    "repo_name",
    "org_login",
    "created_at",
    "event_date",
    "event_hour",
    "event_day_of_week",
    "public",
]

# The eight event types with their own column in the daily mart, in column order.
DAILY_COUNTERS = [
    ("push_events", "PushEvent"),
    ("pr_events", "PullRequestEvent"),
    ("issue_events", "IssuesEvent"),
    ("watch_events", "WatchEvent"),
    ("fork_events", "ForkEvent"),
    ("create_events", "CreateEvent"),
    ("issue_comment_events", "IssueCommentEvent"),
    ("pr_review_events", "PullRequestReviewEvent"),
]

# The sixteen event types the staging check accepts (exact case).
ACCEPTED_EVENT_TYPES = [
    "PushEvent",
    "PullRequestEvent",
    "IssuesEvent",
    "WatchEvent",
    "ForkEvent",
    "CreateEvent",
    "IssueCommentEvent",
    "PullRequestReviewEvent",
    "DeleteEvent",
    "PullRequestReviewCommentEvent",
    "CommitCommentEvent",
    "ReleaseEvent",
    "PublicEvent",
    "MemberEvent",
    "GollumEvent",
    "SponsorshipEvent",
]


LAKE_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LAKE_OBJECTS = T.StructType(
    [
        T.StructField("object_path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("md5_hex", T.StringType()),
    ]
)

ARCHIVE_HOURS = T.StructType(
    [
        T.StructField("source_url", T.StringType()),
        T.StructField("archive_date", T.DateType()),
        T.StructField("archive_hour", T.LongType()),
        T.StructField("http_status", T.LongType()),
        T.StructField("content_length", T.LongType()),
        T.StructField("checked_at", T.TimestampType()),
    ]
)

TASK_RUNS = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("data_date", T.DateType()),
        T.StructField("task", T.StringType()),
        T.StructField("try_number", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
    ]
)

EVENT_KINDS = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("counter_column", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("retired_on", T.DateType()),
    ]
)

# Tables read with a declared schema rather than one inferred from the files.
DECLARED = {
    "events_raw": RAW_TABLE,
    "pull_events": RAW_TABLE,
    "lake_lines": LAKE_LINES,
    "lake_objects": LAKE_OBJECTS,
    "archive_hours": ARCHIVE_HOURS,
    "task_runs": TASK_RUNS,
    "event_kinds": EVENT_KINDS,
}
