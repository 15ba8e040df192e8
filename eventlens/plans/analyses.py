"""Jobs for the activity and payload analyses: each reads ``events_raw`` from a tables folder,
stages it and runs one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import (
    activity,
    approx,
    community,
    forks,
    marts,
    payloads,
    pull_requests,
    sessions,
    stars,
    trends,
)
from eventlens.operators.staging import stage_events
from eventlens.session import checkpoint_root, configure, new_work_dir
from eventlens.sources.tables import read_table

DEFAULT_RANGE = ("2026-10-01", "2026-10-30")


def _staged(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    configure(spark)
    return stage_events(read_table(spark, tables_dir, "events_raw"), extra)


def daily_type_counts_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_type_counts_long(_staged(spark, tables_dir))


def daily_activity_range(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1]
) -> DataFrame:
    """The daily mart over events dated ``start``..``end`` only, reading only that range."""
    return marts.daily_activity(activity.in_date_range(_staged(spark, tables_dir), start, end))


def repo_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.repo_daily_activity(_staged(spark, tables_dir))


def actor_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.actor_daily_activity(_staged(spark, tables_dir))


def org_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.org_activity_summary(_staged(spark, tables_dir))


def top_repos_by_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_repos_by_events(_staged(spark, tables_dir), k=10)


def top_repos_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_repos_per_type(_staged(spark, tables_dir), k=5)


def new_actors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.new_actors_daily(_staged(spark, tables_dir))


def hour_weekday_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.hour_weekday_by_type(_staged(spark, tables_dir))


def bot_activity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.bot_activity_share(_staged(spark, tables_dir))


def weekly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.weekly_activity(_staged(spark, tables_dir))


def type_share_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.type_share_weekly(_staged(spark, tables_dir))


def actor_breadth_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.actor_breadth_top(_staged(spark, tables_dir), k=20)


def push_commits_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.push_commits_daily(_staged(spark, tables_dir, ("payload",)))


def pull_request_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.pull_request_outcomes_daily(_staged(spark, tables_dir, ("payload",)))


def review_states_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.review_states_daily(_staged(spark, tables_dir, ("payload",)))


def ref_changes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.ref_changes_daily(_staged(spark, tables_dir, ("payload",)))


def repo_fork_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.repo_fork_counts(_staged(spark, tables_dir, ("payload",)))


def releases_per_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.releases_per_repo(_staged(spark, tables_dir, ("payload",)))


def payload_fields_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.payload_fields_extract(_staged(spark, tables_dir, ("payload",)))


def payload_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.payload_validity(_staged(spark, tables_dir, ("payload",)))


def approx_daily_unique_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_unique_actors(_staged(spark, tables_dir))


def approx_type_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_type_reach(_staged(spark, tables_dir))


def approx_heavy_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_repos(_staged(spark, tables_dir))


def actor_events_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.actor_events_quantiles_daily(_staged(spark, tables_dir))


def sampled_type_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event type's share, estimated from one percent of the staged rows.

    Rows are drawn by their place in the stored files, so the sample does not depend on how a
    scan is split into tasks.
    """
    configure(spark)
    raw = read_table(spark, tables_dir, "events_raw")
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index", "id")
    return approx.sampled_type_shares(stage_events(raw.withColumn("place", place), ("place",)), "place")


def fork_network_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return forks.fork_roots(forks.fork_edges(_staged(spark, tables_dir, ("payload",))))


def daily_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourteen-day forecast of daily staged events, with 95% intervals."""
    return trends.volume_forecast(trends.daily_totals(_staged(spark, tables_dir)), horizon=14)


def activity_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose volume or type mix departs from the days before them."""
    return trends.anomaly_days(_staged(spark, tables_dir))


def repo_star_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New stars per repository and day, with the trailing seven-day sum."""
    return sessions.repo_star_growth(_staged(spark, tables_dir))


def actor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each actor, split at 30 minutes without events."""
    return sessions.actor_sessions(_staged(spark, tables_dir))


def actor_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the actors first seen in a week, how many are active in each later week."""
    return community.actor_retention_weekly(_staged(spark, tables_dir))


def repo_bus_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How few people make half of each repository's pushes."""
    return community.repo_bus_factor(_staged(spark, tables_dir))


def throwaway_star_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each repository's stars by accounts that were seen doing nothing else."""
    return community.throwaway_star_share(_staged(spark, tables_dir))


def _pull_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return stage_events(read_table(spark, tables_dir, "pull_events"), ("payload",))


def pr_merge_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from opening to merge, per repository and day of merging."""
    return pull_requests.merge_latency(_pull_events(spark, tables_dir))


def pr_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open pull requests of each repository at the end of each day."""
    checkpoint_root(spark)
    return pull_requests.backlog_daily(_pull_events(spark, tables_dir))


def active_actors_28d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct actors over the last day, 7 days and 28 days, for each day with events."""
    return community.active_actors(_staged(spark, tables_dir))


def contributor_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By which steps accounts come to contribute to a repository, and how long it takes them."""
    checkpoint_root(spark)
    return community.contributor_paths(_staged(spark, tables_dir), _pull_events(spark, tables_dir))


def related_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each repository, the five others most often starred by the same people."""
    checkpoint_root(spark)
    return stars.related_repos(_staged(spark, tables_dir))


def repo_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories by stars that count more when given by people of influential repositories."""
    checkpoint_root(spark)
    return stars.repo_influence(_staged(spark, tables_dir))


def lockstep_star_groups(
    spark: SparkSession, tables_dir: str, min_stars: int = 3, min_similarity: float = 0.5
) -> DataFrame:
    """Groups of accounts that star nearly the same repositories, a sign of stars on order."""
    checkpoint_root(spark)
    return stars.lockstep_groups(_staged(spark, tables_dir), min_stars, min_similarity)


def release_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The release that first shipped each merged pull request."""
    return pull_requests.release_contents(_pull_events(spark, tables_dir), _staged(spark, tables_dir, ("payload",)))
