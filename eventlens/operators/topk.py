"""Exact top-k, overall and per group, without a global sort or one task per group.

``top_k`` orders and limits, which Spark plans as a per-partition top-k followed by a merge of
at most ``k`` rows per partition (TakeOrderedAndProject), not a full sort.

``top_k_per_group`` ranks with ``row_number`` and keeps ranks up to ``k``. Spark's optimizer
turns that filter into a partial WindowGroupLimit that runs before the shuffle, so each map task
sends at most ``k`` rows per group: a group holding a third of all rows costs the final task only
``k`` rows per map partition, never the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order`` (a total order), numbered 1..k."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), numbered 1..k."""
    window = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("long"))
