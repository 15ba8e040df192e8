"""The names of repositories over time, as periods of validity.

A repository keeps its id when it is renamed. A period runs from the first event under a name to
the first event under the next one; a name that returns later starts a new period. Input is
staging; rows without a repository id or name are left out. Repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.calendar import utc_hour_start


def _named(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("repo_id").isNotNull() & F.col("repo_name").isNotNull()).select(
        "repo_id", "created_at", "repo_name"
    )


def _changes(names: DataFrame, *within: str) -> DataFrame:
    """The rows whose name differs from the one before, and the first row of each group."""
    before = F.lag("repo_name").over(Window.partitionBy("repo_id", *within).orderBy("created_at"))
    kept = names.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("repo_name")))
    return kept.drop("before")


def _periods(names: DataFrame) -> DataFrame:
    """Periods from (repo_id, created_at, repo_name) rows.

    Of several names at one time the smallest counts. Changes are first found within each hour, so
    that a repository with very many events is spread over its hours; only its changes and one row
    for each of its hours are then sorted together.
    """
    single = names.groupBy("repo_id", "created_at").agg(F.min("repo_name").alias("repo_name"))
    hourly = _changes(single.withColumn("hour", utc_hour_start("created_at")), "hour")
    following = F.lead("created_at").over(Window.partitionBy("repo_id").orderBy("created_at"))
    return _changes(hourly).select(
        "repo_id",
        F.col("created_at").alias("valid_from"),
        following.alias("valid_to"),
        "repo_name",
    )


def name_periods(staged: DataFrame) -> DataFrame:
    """One row per repository and period of a name: repo_id, valid_from, valid_to (null for the
    current name) and repo_name."""
    return _periods(_named(staged))


def earliest_changes(changed: DataFrame) -> DataFrame:
    """For each repository among the added or removed staging rows ``changed``, the time of the
    earliest one as ``since``. Names before it cannot have changed."""
    return _named(changed).groupBy("repo_id").agg(F.min("created_at").alias("since"))


def updated_periods(periods: DataFrame, staged: DataFrame, since: DataFrame) -> DataFrame:
    """``periods`` brought up to date with ``staged``, given ``earliest_changes`` of what changed.

    Repositories without changes keep their rows. The others keep the periods that began before
    their earliest change, and only their events from then on are read again.
    """
    untouched = periods.join(since, "repo_id", "left_anti")
    earlier = (
        periods.join(since, "repo_id")
        .where(F.col("valid_from") < F.col("since"))
        .select("repo_id", F.col("valid_from").alias("created_at"), "repo_name")
    )
    first = since.agg(F.min("since")).first()[0]
    # The earliest change of all reaches the scan as a filter.
    recent = staged.where(F.col("created_at") >= F.lit(first).cast("timestamp"))
    later = _named(recent).join(since, "repo_id").where(F.col("created_at") >= F.col("since"))
    return untouched.unionByName(_periods(earlier.unionByName(later.drop("since"))))


def with_name_at(rows: DataFrame, at: str, periods: DataFrame) -> DataFrame:
    """``rows`` (with a ``repo_id``) and the repository's name at the time ``at`` as ``name_then``,
    null before its first event."""
    known = periods.select(
        F.col("repo_id").alias("of_repo"), "valid_from", "valid_to", F.col("repo_name").alias("name_then")
    )
    valid = (
        (F.col("repo_id") == F.col("of_repo"))
        & (F.col(at) >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    )
    return rows.join(known, valid, "left").select(*[rows[c] for c in rows.columns], "name_then")


# The periods in SQL over a table or view named events_raw.
NAME_PERIODS_SQL = """
WITH seen AS (
  SELECT repo.id AS repo_id, created_at, min(repo.name) AS repo_name
  FROM events_raw
  WHERE id IS NOT NULL AND type IS NOT NULL AND created_at IS NOT NULL
    AND repo.id IS NOT NULL AND repo.name IS NOT NULL
  GROUP BY repo.id, created_at
), compared AS (
  SELECT *, lag(repo_name) OVER (PARTITION BY repo_id ORDER BY created_at) AS before FROM seen
)
SELECT repo_id, created_at AS valid_from,
       lead(created_at) OVER (PARTITION BY repo_id ORDER BY created_at) AS valid_to, repo_name
FROM compared
WHERE before IS DISTINCT FROM repo_name
"""
