"""Data-quality profiles of the raw table and staging: what is missing, repeated, late,
renamed or outside the vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.functions.calendar import utc_date
from eventlens.operators.staging import usable
from eventlens.schema import RAW_EVENT, STAGING_COLUMNS


def _rows():
    """Row count, repeats included."""
    return F.count(F.lit(1))


def staging_null_profile(staged: DataFrame) -> DataFrame:
    """Null rows per staging column, in one pass."""
    counts = staged.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in STAGING_COLUMNS])
    return counts.unpivot([], STAGING_COLUMNS, "column_name", "null_rows")


def duplicate_event_ids(staged_raw: DataFrame) -> DataFrame:
    """Ids held by two or more staged rows: copies, distinct load days, and whether all copies
    are equal in every raw column.

    ``staged_raw`` is raw rows that pass staging (raw columns and ``load_date``). Copies are
    compared through two independent 64-bit hashes of the whole row, so the shuffle carries a
    few numbers per id rather than the rows themselves.
    """
    leaves = [F.col("load_date")]
    for field in RAW_EVENT.fields:
        if isinstance(field.dataType, StructType):
            leaves += [F.col(field.name), *(F.col(field.name)[x] for x in field.dataType.names)]
        else:
            leaves.append(F.col(field.name))
    # Spark's hashes skip null values; hashing the null flag of every leaf as well keeps a value
    # moved next to a null from hashing like the original row.
    fields = [*leaves, *[F.isnull(c) for c in leaves]]
    h1 = F.xxhash64(*fields)
    h2 = F.xxhash64(F.lit("second"), *fields)
    return (
        staged_raw.groupBy(F.col("id").alias("event_id"))
        .agg(
            _rows().alias("copies"),
            F.count_distinct("load_date").alias("load_dates"),
            ((F.min(h1) == F.max(h1)) & (F.min(h2) == F.max(h2))).alias("identical"),
        )
        .where(F.col("copies") > 1)
    )


def unaccepted_event_types(staged: DataFrame, kinds: DataFrame) -> DataFrame:
    """Staged types not accepted by the vocabulary (exact text), with rows and first and last
    day. Types are aggregated first, so the anti join sees one row per type."""
    per_type = staged.groupBy("event_type").agg(
        _rows().alias("rows"),
        F.min("event_date").alias("first_seen"),
        F.max("event_date").alias("last_seen"),
    )
    accepted = kinds.where(F.col("accepted")).select("event_type").distinct()
    return per_type.join(accepted, "event_type", "left_anti")


def dropped_raw_rows(raw: DataFrame) -> DataFrame:
    """Per load day: rows missing the id, the type, the creation time, and rows dropped."""
    return (
        raw.groupBy("load_date")
        .agg(
            F.count_if(F.col("id").isNull()).alias("missing_id"),
            F.count_if(F.col("type").isNull()).alias("missing_type"),
            F.count_if(F.col("created_at").isNull()).alias("missing_created_at"),
            F.count_if(~usable(raw)).alias("dropped"),
        )
        .orderBy("load_date")
    )


def late_loaded_events(raw: DataFrame) -> DataFrame:
    """Rows per (load day, days between event date and load day), for non-zero lags."""
    lag = F.datediff(F.col("load_date"), utc_date("created_at")).cast("long")
    return (
        raw.where(F.col("created_at").isNotNull())
        .select("load_date", lag.alias("lag_days"))
        .where(F.col("lag_days") != 0)
        .groupBy("load_date", "lag_days")
        .agg(_rows().alias("rows"))
    )


def load_metrics(raw: DataFrame) -> DataFrame:
    """Per load day: rows loaded, rows dated before the load day, unusable rows, distinct ids."""
    return (
        raw.groupBy("load_date")
        .agg(
            _rows().alias("rows_loaded"),
            F.count_if(utc_date("created_at") < F.col("load_date")).alias("late_rows"),
            F.count_if(~usable(raw)).alias("unusable_rows"),
            F.count_distinct("id").alias("distinct_ids"),
        )
        .orderBy("load_date")
    )


def _renames(staged: DataFrame, key: str, name: str, out_key: str, plural: str) -> DataFrame:
    """Keys seen under two or more names: how many, the first name and the last name.

    The first name is the one at the earliest ``created_at`` and the last the one at the latest,
    ties going to the smallest name. Events are first folded into one row per key and name.
    """
    rows = staged.where(F.col(key).isNotNull() & F.col(name).isNotNull())
    micros = F.unix_micros("created_at")
    names = rows.groupBy(F.col(key).alias(out_key), F.col(name).alias("n")).agg(
        F.min(micros).alias("first_t"), F.max(micros).alias("last_t")
    )
    return (
        names.groupBy(out_key)
        .agg(
            F.count(F.lit(1)).alias(plural),
            F.min(F.struct("first_t", "n")).alias("first"),
            F.min(F.struct((-F.col("last_t")).alias("t"), "n")).alias("last"),
        )
        .where(F.col(plural) > 1)
        .select(
            out_key,
            plural,
            F.col("first.n").alias(f"first_{name.split('_')[1]}"),
            F.col("last.n").alias(f"last_{name.split('_')[1]}"),
        )
    )


def actor_renames(staged: DataFrame) -> DataFrame:
    """Actor ids seen under more than one login, with the first and last login."""
    return _renames(staged, "actor_id", "actor_login", "actor_id", "logins")


def repo_renames(staged: DataFrame) -> DataFrame:
    """Repository ids seen under more than one name, with the first and last name."""
    return _renames(staged, "repo_id", "repo_name", "repo_id", "names")


# Reference SQL (DuckDB dialect) over views named events_raw and event_kinds, used by tests.
_STAGED = """
WITH staged AS (
  SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS event_date
  FROM events_raw
  WHERE id IS NOT NULL AND type IS NOT NULL AND created_at IS NOT NULL
)
"""

STAGING_NULL_PROFILE_SQL = _STAGED + """
SELECT column_name, null_rows FROM (
  SELECT count(*) FILTER (WHERE id IS NULL) AS event_id,
         count(*) FILTER (WHERE type IS NULL) AS event_type,
         count(*) FILTER (WHERE actor.id IS NULL) AS actor_id,
         count(*) FILTER (WHERE actor.login IS NULL) AS actor_login,
         count(*) FILTER (WHERE repo.id IS NULL) AS repo_id,
         count(*) FILTER (WHERE repo.name IS NULL) AS repo_name,
         count(*) FILTER (WHERE org.login IS NULL) AS org_login,
         count(*) FILTER (WHERE created_at IS NULL) AS created_at,
         count(*) FILTER (WHERE event_date IS NULL) AS event_date,
         count(*) FILTER (WHERE created_at IS NULL) AS event_hour,
         count(*) FILTER (WHERE created_at IS NULL) AS event_day_of_week,
         count(*) FILTER (WHERE public IS NULL) AS public
  FROM staged
) UNPIVOT (null_rows FOR column_name IN (event_id, event_type, actor_id, actor_login, repo_id,
           repo_name, org_login, created_at, event_date, event_hour, event_day_of_week, public))
"""

DUPLICATE_EVENT_IDS_SQL = _STAGED + """
SELECT id AS event_id, count(*) AS copies, count(DISTINCT load_date) AS load_dates,
       count(DISTINCT (id, type, actor, repo, org, payload, public, created_at, load_date)) = 1
         AS identical
FROM staged GROUP BY id HAVING count(*) > 1
"""

UNACCEPTED_EVENT_TYPES_SQL = _STAGED + """
SELECT type AS event_type, count(*) AS rows, min(event_date) AS first_seen,
       max(event_date) AS last_seen
FROM staged
WHERE type NOT IN (SELECT event_type FROM event_kinds WHERE accepted)
GROUP BY type
"""

DROPPED_RAW_ROWS_SQL = """
SELECT load_date, count(*) FILTER (WHERE id IS NULL) AS missing_id,
       count(*) FILTER (WHERE type IS NULL) AS missing_type,
       count(*) FILTER (WHERE created_at IS NULL) AS missing_created_at,
       count(*) FILTER (WHERE id IS NULL OR type IS NULL OR created_at IS NULL) AS dropped
FROM events_raw GROUP BY load_date ORDER BY load_date
"""

LATE_LOADED_EVENTS_SQL = """
SELECT load_date, CAST(load_date - CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS BIGINT)
         AS lag_days, count(*) AS rows
FROM events_raw WHERE created_at IS NOT NULL
GROUP BY 1, 2 HAVING lag_days <> 0
"""

LOAD_METRICS_SQL = """
SELECT load_date, count(*) AS rows_loaded,
       count(*) FILTER (WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) < load_date) AS late_rows,
       count(*) FILTER (WHERE id IS NULL OR type IS NULL OR created_at IS NULL) AS unusable_rows,
       count(DISTINCT id) AS distinct_ids
FROM events_raw GROUP BY load_date ORDER BY load_date
"""

ACTOR_RENAMES_SQL = _STAGED + """
SELECT actor.id AS actor_id, count(DISTINCT actor.login) AS logins,
       first(actor.login ORDER BY created_at, actor.login COLLATE "C") AS first_login,
       first(actor.login ORDER BY created_at DESC, actor.login COLLATE "C") AS last_login
FROM staged WHERE actor.id IS NOT NULL AND actor.login IS NOT NULL
GROUP BY actor.id HAVING count(DISTINCT actor.login) > 1
"""

REPO_RENAMES_SQL = _STAGED + """
SELECT repo.id AS repo_id, count(DISTINCT repo.name) AS names,
       first(repo.name ORDER BY created_at, repo.name COLLATE "C") AS first_name,
       first(repo.name ORDER BY created_at DESC, repo.name COLLATE "C") AS last_name
FROM staged WHERE repo.id IS NOT NULL AND repo.name IS NOT NULL
GROUP BY repo.id HAVING count(DISTINCT repo.name) > 1
"""
