"""Named Parquet tables under a folder, read in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlens.schema import DECLARED


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``{root}/{name}.parquet`` (a file or a folder of files).

    Tables with a declared schema are read with it, which also spares Spark a job to infer
    the schema from file footers.
    """
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(root, name))


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The table ``name`` under ``root`` read as a stream of Parquet files.

    A table stored as a folder is watched as that folder, so files added to it later arrive as
    new micro-batches. A table stored as a single file is picked out of its parent folder
    by name, since the file source only watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(file) and files.getFileStatus(file).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
