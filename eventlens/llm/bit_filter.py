"""Bloom filters built and looked up with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def positions(key: str | Column, bits: int, probes: int, salt: int = 0) -> list[Column]:
    """Where ``key`` falls in a filter of ``bits`` bits, once for each probe."""
    return [F.pmod(F.xxhash64(F.lit(salt * 64 + i), key), F.lit(bits)) for i in range(probes)]


def bit_words(set_bits: DataFrame) -> DataFrame:
    """One row with the filter as an array of 64-bit ``words``, from the ``position`` of set bits."""
    words = set_bits.groupBy(F.expr("position div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(position % 64 as int))")).alias("bits")
    )
    # Words without a set bit have no row; zeros fill their places.
    return words.agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("found")).select(
        F.expr(
            "flatten(transform(found, (x, i) -> concat("
            "array_repeat(0L, x.word - if(i = 0, -1, get(found, i - 1).word) - 1), array(x.bits))))"
        ).alias("words")
    )


def contains(words: Column, probes: list[Column]) -> Column:
    """Whether all bits at ``probes`` are set; never false for a key whose bits were set."""
    hit = F.lit(True)
    for position in probes:
        word = F.coalesce(F.get(words, F.floor(position / 64).cast("int")), F.lit(0).cast("long"))
        hit = hit & (F.getbit(word, (position % 64).cast("int")) == 1)
    return hit
