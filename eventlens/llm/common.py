"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import checkpoint_root, new_work_dir

BATCH_BYTES = 8 << 20


def text_of(column: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once as Parquet in the shared work folder and read back from there."""
    path = new_work_dir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def settled(frame: DataFrame) -> DataFrame:
    """``frame`` checkpointed in the shared folder.

    An aggregate that is joined back to its rows is settled first, since Spark splits the skewed
    partitions of a join only where both of its sides come straight from a shuffle.
    """
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``BATCH_BYTES`` of ``column``, one row at least."""
    for batch in batches:
        if batch.num_rows:
            rows = max(1, batch.num_rows * BATCH_BYTES // max(1, batch.column(column).nbytes))
            for start in range(0, batch.num_rows, rows):
                yield batch.slice(start, rows)


def smallest_reached(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest index that each of ``size`` nodes reaches over the links between a and b."""
    low = np.arange(size)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
