"""A raw table kept by event date, whose small files can be merged.

::

    {root}/write=N/merged=0/event_date=E/part-*.parquet   rows added by the N-th write
    {root}/write=N/merged=1/event_date=E/part-*.parquet   all rows of that date before it, merged

Each daily load adds files to the partitions of the dates that its events have, so late events
leave ever more small files in old partitions. A merge writes the rows of such dates anew, into
fewer files, as one further write. Readers take a date's latest merged copy and what was added
after it. They pass over writes that did not finish, so a merge that fails partway neither loses
nor doubles a row. Replaced files are left for the storage's own expiry rules.

Writes take turns: nothing may be added while a merge runs.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.calendar import utc_date
from eventlens.plans.load import MAX_CONCURRENT_DAYS, sorted_for_write
from eventlens.plans.warehouse import STORED_RAW, folders

TARGET_BYTES = 128 << 20

_WRITE_FOLDER = re.compile(r"write=(\d+)")
_STORED = T.StructType(
    STORED_RAW.fields + [T.StructField("write", T.IntegerType()), T.StructField("merged", T.IntegerType())]
)


def _on_dates(dates: Sequence) -> Column:
    """Whether a row's event date, which can be null, is one of ``dates``."""
    known = F.col("event_date").isin([d for d in dates if d is not None])
    return F.coalesce(known, F.lit(None in dates))


@dataclass(frozen=True)
class DatedRawTable:
    root: str

    def _write(self, rows: DataFrame, number: int, merged: int) -> None:
        (
            rows.withColumn("merged", F.lit(merged))
            .write.mode("errorifexists")
            .partitionBy("merged", "event_date")
            .parquet(f"{self.root}/write={number}")
        )

    def _next_write(self, spark: SparkSession) -> int:
        return max(map(int, folders(spark, self.root, _WRITE_FOLDER)), default=0) + 1

    def add(self, spark: SparkSession, batches: Sequence[DataFrame]) -> None:
        """Add each of ``batches`` (raw columns and ``load_date``) as a write of its own."""
        first = self._next_write(spark)

        def write(number: int, batch: DataFrame) -> None:
            self._write(sorted_for_write(batch.withColumn("event_date", utc_date("created_at"))), number, 0)

        with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_DAYS) as pool:
            list(pool.map(write, range(first, first + len(batches)), batches))

    def _current(self, spark: SparkSession) -> DataFrame:
        """The stored rows that count, with the columns of the folders."""
        stored = spark.read.schema(_STORED).parquet(self.root)
        finished = folders(spark, self.root, _WRITE_FOLDER)
        broken = [int(number) for number, done in finished.items() if not done]
        if broken:
            stored = stored.where(~F.col("write").isin(broken))
        # One row per date that was ever merged.
        latest = stored.where("merged = 1").groupBy("event_date").agg(F.max("write").alias("write"))
        merges = defaultdict(list)
        for row in latest.collect():
            merges[row["write"]].append(row["event_date"])
        for number, dates in merges.items():
            stored = stored.where((F.col("write") >= number) | ~_on_dates(dates))
        return stored

    def read(self, spark: SparkSession) -> DataFrame:
        """Every row of the table: raw columns, ``load_date`` and ``event_date``."""
        return self._current(spark).select(*STORED_RAW.fieldNames())

    def partitions(self, spark: SparkSession) -> DataFrame:
        """Rows, data files and their bytes for each event date. Reads no column of the files."""
        per_file = (
            self._current(spark)
            .select("event_date", "_metadata.file_path", "_metadata.file_size")
            .groupBy("event_date", "file_path", "file_size")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        return per_file.groupBy("event_date").agg(
            F.sum("rows").alias("rows"),
            F.count(F.lit(1)).alias("files"),
            F.sum("file_size").alias("bytes"),
        )

    def merge_small_files(self, spark: SparkSession, target_bytes: int = TARGET_BYTES) -> list:
        """Rewrite each event date that has more than 1 + 2 * bytes / ``target_bytes`` files into
        files of about ``target_bytes``, sorted by type. Returns the rewritten dates.

        Merged rows can take less room than the files they come from, which makes their own files
        too many again. The dates are then merged once more, each time into fewer files.
        """
        rewritten = set()
        while True:
            crowded = [
                (row["event_date"], math.ceil(row["bytes"] / target_bytes))
                for row in self.partitions(spark).collect()
                if row["files"] > 1 + 2 * row["bytes"] / target_bytes
            ]
            if not crowded:
                return list(rewritten)
            self._merge(spark, crowded)
            rewritten.update(date for date, _ in crowded)

    def _merge(self, spark: SparkSession, crowded: list[tuple]) -> None:
        """Write the rows of each (event date, number of files) in ``crowded`` anew."""
        wanted = spark.createDataFrame(crowded, "of_date date, pieces int")
        # A row's place in storage deals equal rows evenly, and alike when a task is repeated.
        place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        rows = (
            self._current(spark)
            .where(_on_dates([date for date, _ in crowded]))
            .select(*STORED_RAW.fieldNames(), place.alias("place"))
            .join(wanted, F.col("event_date").eqNullSafe(F.col("of_date")))
            .withColumn("piece", F.pmod("place", "pieces"))
        )
        dealt = rows.repartition(sum(pieces for _, pieces in crowded), "event_date", "piece")
        merged = dealt.select(*STORED_RAW.fieldNames()).sortWithinPartitions("event_date", "type", "id")
        self._write(merged, self._next_write(spark), 1)
