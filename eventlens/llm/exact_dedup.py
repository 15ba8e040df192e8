"""Exact copies of whole texts, found with two passes over a Bloom filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.bit_filter import bit_words, contains, positions
from eventlens.llm.common import ascii_lower, settled, stored, text_of

BITS_PER_TEXT = 16
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 29
PROBES = 2


def exact_copies(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``, the row that stays of those with an equal text.

    Texts are equal when they are identical after A-Z is lower-cased; null counts as empty. The
    row with the largest doc_id stays (null is smallest), and of rows that also share it just one.

    The first pass sets a filter's bits where the hashes of two rows meet; the second looks every
    hash up. Rows with a bit unset have no copy and pass straight through; only the others, the
    copies and a few false alarms, are shuffled and grouped by their SHA-256. The filter takes 16
    bits a row up to 64 MB; beyond, more rows are grouped for nothing and the result is the same.

    Returns doc_id, keep_id, group_size, kept and text_sha256.
    """
    hashes = stored(
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row_id"),
            F.sha2(ascii_lower(text_of()), 256).alias("text_sha256"),
        ),
        "text-hashes",
    )
    bits = LEAST_BITS
    while bits < min(MOST_BITS, BITS_PER_TEXT * hashes.count()):
        bits *= 2
    probes = positions("text_sha256", bits, PROBES)
    repeats = hashes.select(F.explode(F.array(*probes)).alias("position")).groupBy("position").count()
    words = settled(bit_words(repeats.where("count > 1"))).scalar()
    looked_up = hashes.withColumn("hit", contains(words, probes))
    single = looked_up.where("not hit").select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    repeated = looked_up.where("hit").drop("hit")
    groups = settled(
        repeated.groupBy(F.col("text_sha256").alias("of_sha256")).agg(
            F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row_id")).alias("best")
        )
    )
    return single.union(
        repeated.join(groups, repeated.text_sha256 == groups.of_sha256).select(
            "doc_id",
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
            (F.col("row_id") == F.col("best.row_id")).alias("kept"),
            "text_sha256",
        )
    )
