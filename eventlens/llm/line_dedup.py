"""Dropping lines that many documents share, such as menus, notices and boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import ascii_lower, settled, stored, text_of

# The ASCII white space that a line's key loses at both ends.
BLANKS = " \t\n\v\f\r"
WORD_BITS = 64


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def keep_bitmaps(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Which lines stay, as a compressed bitmap for each document that loses any.

    A line's key is the line without blanks at its ends and with A-Z lower-cased. Keys of at
    least ``min_chars`` code points found in at least ``min_documents`` documents lose all their
    lines. Hashes of the keys are range-partitioned together with the document, which spreads a
    key found everywhere over many partitions, and sorted by document and position; streaming
    over them marks a key's first line in each document, and those are counted.

    Returns doc_id, text_hash (rows that share a doc_id are told apart by their text; rows equal
    in both are one document), n_dropped and keep: an array of (word, bits), where bit i of word
    w is set if line 64 * w + i stays. Words all of whose lines stay are left out.
    """
    keys = stored(
        docs.select(
            "doc_id",
            F.xxhash64(text_of()).alias("text_hash"),
            F.posexplode(_lines(ascii_lower(text_of()))).alias("position", "line"),
        )
        .select("doc_id", "text_hash", "position", F.btrim("line", F.lit(BLANKS)).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(F.xxhash64("key").alias("line_hash"), "doc_id", "text_hash", "position"),
        "line-keys",
    )
    in_document = Window.partitionBy("line_hash", "doc_id", "text_hash").orderBy("position")
    shared = settled(
        keys.repartitionByRange("line_hash", "doc_id", "text_hash")
        .withColumn("nth", F.row_number().over(in_document))
        .where("nth = 1")
        .groupBy("line_hash")
        .count()
        .where(F.col("count") >= min_documents)
        .select(F.col("line_hash").alias("shared_hash"))
    )
    bit = F.expr(f"shiftleft(1L, position % {WORD_BITS})")
    word = F.expr(f"position div {WORD_BITS}").cast("int")
    return (
        keys.join(shared, keys.line_hash == shared.shared_hash)
        .groupBy("doc_id", "text_hash", word.alias("word"))
        .agg(F.bit_or(bit).alias("dropped"))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.sum(F.bit_count("dropped")).cast("long").alias("n_dropped"),
            F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("dropped").alias("bits")))).alias(
                "keep"
            ),
        )
    )


def _whole_bitmap(keep: Column) -> Column:
    """All words of a bitmap up to its last stored one, as an array indexed by word."""
    return F.flatten(
        F.transform(
            keep,
            lambda x, i: F.concat(
                F.array_repeat(
                    F.lit(-1).cast("long"),
                    x["word"] - F.when(i == 0, -1).otherwise(F.get(keep, i - 1)["word"]) - 1,
                ),
                F.array(x["bits"]),
            ),
        )
    )


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Every row of ``docs`` with the lines that ``keep_bitmaps`` lets stay.

    Returns row (all given columns as a struct, so no name can clash), n_lines before dropping,
    n_dropped, and kept_text: the other lines joined by a newline. A null text has one empty
    line, and a document that loses all its lines gets the empty text. Rows keep their number;
    an empty table gives an empty result.
    """
    bitmaps = keep_bitmaps(docs, min_documents, min_chars).select(
        F.col("doc_id").alias("of_doc"),
        F.col("text_hash").alias("of_hash"),
        "n_dropped",
        _whole_bitmap(F.col("keep")).alias("words"),
    )
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.col("doc_id").alias("own_doc"),
        text_of().alias("own_text"),
        F.xxhash64(text_of()).alias("own_hash"),
    )
    joined = rows.join(
        bitmaps,
        rows.own_doc.eqNullSafe(bitmaps.of_doc) & (rows.own_hash == bitmaps.of_hash),
        "left",
    )

    def stays(_: Column, i: Column) -> Column:
        word = F.get("words", F.floor(i / WORD_BITS).cast("int"))
        return F.getbit(F.coalesce(word, F.lit(-1).cast("long")), i % WORD_BITS) == 1

    kept = F.array_join(F.filter(_lines(F.col("own_text")), stays), "\n")
    return joined.select(
        "row",
        F.size(_lines(F.col("own_text"))).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
        F.when(F.col("n_dropped").isNull(), F.col("own_text")).otherwise(kept).alias("kept_text"),
    )
