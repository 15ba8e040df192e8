"""As-of joins: for each row, the next row of another table at or after its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.calendar import utc_date


def with_next(rows: DataFrame, at: str, events: DataFrame, event_at: str, key: str, found: str) -> DataFrame:
    """``rows`` with the struct ``found``: the first of ``events`` with the same ``key`` whose
    ``event_at`` is not before the row's ``at``, or null.

    ``events`` has one row for each key and time. Both tables are cut into days. A day's rows look
    for an event later that day; those without one take the first event of the next day that has
    any, which is carried back over the key's days. So a key with very many rows is spread over
    its days, and only one row a day is ever sorted for the whole key.
    """
    event = F.struct(*[F.col(c) for c in events.columns])
    given = F.struct(*[F.col(c) for c in rows.columns])
    kind = events.select(event.alias("event")).schema["event"].dataType
    own = rows.schema
    marked = rows.select(
        F.col(key).alias("key"), F.col(at).alias("at"), F.lit(0).alias("order"), given.alias("row"), F.lit(None).cast(kind).alias("event")
    ).union(
        events.select(F.col(key).alias("key"), F.col(event_at).alias("at"), F.lit(1).alias("order"), F.lit(None).cast(own).alias("row"), event.alias("event"))
    )
    dated = marked.withColumn("day", utc_date("at"))
    day = Window.partitionBy("key", "day").orderBy("at", "order").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    days = dated.groupBy("key", "day").agg(F.min_by("event", F.when(F.col("event").isNotNull(), F.col("at"))).alias("first"))
    later = Window.partitionBy("key").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    carried = days.select(F.col("key").alias("of_key"), F.col("day").alias("of_day"), F.first("first", ignorenulls=True).over(later).alias("later"))
    same_day = dated.withColumn("same_day", F.first("event", ignorenulls=True).over(day)).where("order = 0")
    joined = same_day.join(carried, same_day.key.eqNullSafe(carried.of_key) & same_day.day.eqNullSafe(carried.of_day), "left")
    return joined.select("row.*", F.coalesce("same_day", "later").alias(found))
