"""Warehouse layout under one root folder.

::

    {root}/raw/load_date=D/event_date=E/part-*.parquet   raw events, one folder per daily batch
    {root}/marts/{daily,type_summary,hourly}/version=N/   marts, a folder for each rebuild
    {root}/quarantine/load_date=D/                        lake lines that could not be loaded
    {root}/streamed/batch_id=N/                           raw events appended by a stream
    {root}/progress/D/                                    finished tasks of the day's run

The raw table is partitioned by the batch that loaded a row first and by the row's UTC event
date second. Replacing a batch overwrites exactly ``load_date=D``, which is idempotent whatever
event dates the batch holds (late events, null timestamps, an empty batch), while filters on
``event_date`` still prune folders.

A mart is read from its latest finished version. A rebuild writes the next one beside it, so the
mart stays readable meanwhile, and a rebuild that fails changes nothing. Older versions are left
for the storage's own expiry rules.

A warehouse can sit on top of an existing raw table kept elsewhere (``base``, raw columns plus
``load_date``). Loading a day then writes only that day's batch: the raw table reads as the base
without the batches loaded here, plus those batches. History is never rewritten to load a day.
Streamed events belong to the raw table until their day is loaded as a batch, which replaces them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.calendar import utc_date
from eventlens.schema import RAW_COLUMNS, RAW_TABLE

# The stored raw table: raw columns, the loading batch and the partition event date.
STORED_RAW = T.StructType(RAW_TABLE.fields + [T.StructField("event_date", T.DateType())])

_BATCH_FOLDER = re.compile(r"load_date=(\d{4}-\d{2}-\d{2})")
_VERSION_FOLDER = re.compile(r"version=(\d+)")


def folders(spark: SparkSession, path: str, name: re.Pattern) -> dict[str, bool]:
    """The folders under ``path`` called ``name``, by its first group, and whether the write that
    made them finished."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return {
        match.group(1): files.exists(hadoop.Path(f"{path}/{match.group(0)}/_SUCCESS"))
        for match in map(name.fullmatch, names)
        if match
    }


def _written_days(spark: SparkSession, path: str) -> list[str]:
    """Load days with a finished batch folder under ``path``, whether or not it holds rows."""
    return sorted(day for day, finished in folders(spark, path, _BATCH_FOLDER).items() if finished)


@dataclass
class Warehouse:
    root: str
    base: DataFrame | None = None

    @property
    def raw_path(self) -> str:
        return f"{self.root}/raw"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def streamed_path(self) -> str:
        return f"{self.root}/streamed"

    def progress_path(self, day: str) -> str:
        return f"{self.root}/progress/{day}"

    def mart_path(self, name: str) -> str:
        return f"{self.root}/marts/{name}"

    def write_mart(self, df: DataFrame, name: str) -> DataFrame:
        """Replace the stored mart ``name`` in full and return the stored copy.

        ``df`` may read the mart's current version, which stays as it is.
        """
        path = self.mart_path(name)
        versions = map(int, folders(df.sparkSession, path, _VERSION_FOLDER))
        written = f"{path}/version={max(versions, default=0) + 1}"
        df.write.mode("errorifexists").parquet(written)
        return df.sparkSession.read.schema(df.schema).parquet(written)

    def read_mart(self, spark: SparkSession, name: str) -> DataFrame:
        """The latest finished version of the mart ``name``."""
        path = self.mart_path(name)
        versions = [int(v) for v, finished in folders(spark, path, _VERSION_FOLDER).items() if finished]
        if not versions:
            raise FileNotFoundError(f"no finished version of the mart {name} under {path}")
        return spark.read.parquet(f"{path}/version={max(versions)}")

    def read_if_stored(self, spark: SparkSession, path: str, schema) -> DataFrame | None:
        """The Parquet files under ``path``, or None while nothing is written there."""
        try:
            return spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def loaded_days(self, spark: SparkSession) -> list[str]:
        """Load days stored in this warehouse, from the partition folders (no data is read)."""
        return _written_days(spark, self.raw_path)

    def quarantined_days(self, spark: SparkSession) -> list[str]:
        """Load days with quarantined lines, from the quarantine's folders."""
        return _written_days(spark, self.quarantine_path)

    def read_raw(self, spark: SparkSession) -> DataFrame:
        """The raw table (raw columns, ``load_date``, ``event_date``)."""
        days = [F.lit(d).cast("date") for d in self.loaded_days(spark)]
        raw = self.read_if_stored(spark, self.raw_path, STORED_RAW)
        streamed = self.read_if_stored(spark, self.streamed_path, RAW_TABLE)
        for older in (self.base, streamed):
            if older is not None:
                kept = older.select(*RAW_COLUMNS, "load_date")
                if days:
                    kept = kept.where(~F.col("load_date").isin(days) | F.col("load_date").isNull())
                kept = kept.withColumn("event_date", utc_date("created_at"))
                raw = kept if raw is None else kept.unionByName(raw)
        return spark.createDataFrame([], STORED_RAW) if raw is None else raw
