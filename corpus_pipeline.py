"""From raw documents to packed training sequences, one stage after another.

Each stage takes the documents that the one before it kept, and its result is written to the
shared work folder and read again, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import stored, tokenizer_file
from eventlens.llm.line_dedup import drop_shared_lines
from eventlens.llm.packing import pack_documents
from eventlens.llm.quality_classifier import score, train
from eventlens.llm.queries import LEAST_QUALITY, quality_labels
from eventlens.llm.simhash_dedup import without_near_duplicates
from eventlens.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scored = score(docs, train(docs, quality_labels(spark, tables)))
    return scored.where(F.col("score") >= LEAST_QUALITY).select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    changed = F.col("n_dropped") > 0
    new = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return drop_shared_lines(docs).select(
        *[
            F.when(changed, new[c]).otherwise(F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c)
            for c in docs.columns
        ]
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs, shingle_words=3)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' token ids in pieces, placed in sequences of 1,024."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_boilerplate),
    ("near-duplicate removal", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in ``tables``; returns the packed pieces."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
