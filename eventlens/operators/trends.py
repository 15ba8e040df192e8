"""Forecasts and anomaly flags over the daily activity trend.

Both work on the daily aggregates (one row per day, a few types per day), which the staging
aggregation produces in one distributed pass. The models are SQL aggregates and windows over
those small frames; only fitted numbers (a few sums, an 8x8 system) reach the driver.
"""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.schema import ACCEPTED_EVENT_TYPES

Z_95 = 1.959963984540054
OTHER_TYPES = "other"


def daily_totals(staged: DataFrame) -> DataFrame:
    return staged.groupBy("event_date").agg(F.count(F.lit(1)).alias("total_events"))


def volume_forecast(daily: DataFrame, horizon: int = 14) -> DataFrame:
    """Forecast ``total_events`` for the ``horizon`` days after the last observed day.

    Model: a linear trend over the day index plus one level per weekday, fitted jointly by least
    squares. One aggregate over the daily rows yields the 8x8 normal equations, solved on the
    driver. Days without events are missing, not zero. The 95% prediction interval uses the
    residual standard deviation and the leverage of each forecast day.
    """
    origin = daily.agg(F.min("event_date")).first()[0]
    if origin is None:
        return daily.sparkSession.createDataFrame(
            [], "forecast_date date, day_of_week bigint, forecast double, lower double, upper double"
        )
    t = F.datediff("event_date", F.lit(origin)).cast("double")
    y = F.col("total_events").cast("double")
    dow = F.dayofweek("event_date")
    sums = [F.sum(t * t), F.sum(t * y), F.sum(y * y), F.count(F.lit(1)), F.max("event_date")]
    for k in range(1, 8):
        day = dow == k
        sums += [F.sum(F.when(day, t)), F.count_if(day), F.sum(F.when(day, y))]
    row = daily.agg(*sums).first()
    tt, ty, yy, n, last = (row[i] or 0 for i in range(5))
    xtx = np.zeros((8, 8))
    xty = np.zeros(8)
    xtx[0, 0], xty[0] = tt, ty
    for k in range(1, 8):
        st, nk, sy = (row[5 + 3 * (k - 1) + j] or 0 for j in range(3))
        xtx[0, k] = xtx[k, 0] = st
        xtx[k, k] = nk
        xty[k] = sy
    inverse = np.linalg.pinv(xtx)
    beta = inverse @ xty
    rank = int(np.linalg.matrix_rank(xtx))
    rss = max(yy - 2 * beta @ xty + beta @ xtx @ beta, 0.0)
    sigma = math.sqrt(rss / max(n - rank, 1))
    rows = []
    for h in range(1, horizon + 1):
        day = last + timedelta(days=h)
        k = (day.isoweekday() % 7) + 1
        x = np.zeros(8)
        x[0], x[k] = float((day - origin).days), 1.0
        point = float(x @ beta)
        width = Z_95 * sigma * math.sqrt(1.0 + float(x @ inverse @ x))
        rows.append((day, k, max(point, 0.0), max(point - width, 0.0), point + width))
    return daily.sparkSession.createDataFrame(
        rows, "forecast_date date, day_of_week bigint, forecast double, lower double, upper double"
    )


def anomaly_days(
    staged: DataFrame,
    history_rows: int = 28,
    z_limit: float = 3.5,
    mix_limit: float = 0.15,
    min_history: int = 7,
) -> DataFrame:
    """Flag days whose volume or type mix departs from the days before them.

    Volume: a robust z-score of the day's total against the median and median absolute
    deviation of the previous ``history_rows`` days of the same weekday group (weekday vs.
    weekend). Mix: total variation distance between the day's type shares and the mean shares
    of the previous ``history_rows`` days. Days with fewer than ``min_history`` earlier days
    are not judged. A day without events between the first and the last one counts as zero
    events, so an outage stands out; it has no type mix.
    """
    # Shares over the accepted vocabulary plus one bucket for any other type, so the number of
    # mix columns stays fixed however dirty the type column is.
    types = [*ACCEPTED_EVENT_TYPES, OTHER_TYPES]
    kind = F.when(F.col("event_type").isin(ACCEPTED_EVENT_TYPES), F.col("event_type")).otherwise(
        F.lit(OTHER_TYPES)
    )
    per_day = (
        staged.withColumn("kind", kind)
        .groupBy("event_date")
        .pivot("kind", types)
        .agg(F.count(F.lit(1)))
        .fillna(0, subset=types)
    )
    span = per_day.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("event_date"))
    every_day = calendar.join(per_day, "event_date", "left").fillna(0, subset=types)
    total = sum((F.col(f"`{t}`") for t in types), F.lit(0))
    daily = every_day.withColumn("total_events", total.cast("long"))
    for i, t in enumerate(types):
        daily = daily.withColumn(f"s{i}", F.try_divide(F.col(f"`{t}`"), F.col("total_events")))
    previous = Window.orderBy("event_date").rowsBetween(-history_rows, -1)
    weekend = F.dayofweek("event_date").isin(1, 7)
    same_kind = Window.partitionBy(weekend).orderBy("event_date").rowsBetween(-history_rows, -1)
    daily = daily.withColumn("history", F.count(F.lit(1)).over(previous))
    daily = daily.withColumn(
        "expected_events", F.percentile_approx("total_events", 0.5, 10_000).over(same_kind)
    )
    daily = daily.withColumn(
        "spread",
        F.percentile_approx(
            F.abs(F.col("total_events") - F.col("expected_events")), 0.5, 10_000
        ).over(same_kind),
    )
    mix = F.lit(0.0)
    for i in range(len(types)):
        mix = mix + F.abs(F.col(f"s{i}") - F.avg(f"s{i}").over(previous))
    daily = daily.withColumn("mix_distance", F.coalesce(mix / 2, F.lit(0.0)))
    z = (F.col("total_events") - F.col("expected_events")) / (
        F.greatest(F.col("spread"), F.lit(1.0)) * F.lit(1.4826)
    )
    judged = F.col("history") >= min_history
    volume_flag = judged & (F.abs(z) > z_limit)
    mix_flag = judged & (F.col("mix_distance") > mix_limit)
    return daily.select(
        "event_date",
        "total_events",
        F.col("expected_events").cast("double").alias("expected_events"),
        F.when(judged, z).alias("z_score"),
        F.when(judged, F.col("mix_distance")).alias("mix_distance"),
        (volume_flag | mix_flag).alias("is_anomaly"),
        F.concat_ws(
            ",",
            F.when(volume_flag & (z > 0), F.lit("volume_high")),
            F.when(volume_flag & (z < 0), F.lit("volume_low")),
            F.when(mix_flag, F.lit("type_mix")),
        ).alias("reasons"),
    ).orderBy("event_date")
