"""Near-duplicate texts by SimHash fingerprints, matched through a Golay code.

The binary Golay code has 4,096 codewords of 23 bits, and every 23-bit word lies within three
bits of exactly one of them. Decoding a word together with its 23 one-bit neighbours gives at most
six codewords, and two words that differ in at most two bits have one in common, since some word
lies within one bit of both.

A 64-bit fingerprint is cut into segments of 23, 23 and 18 bits. Of two fingerprints at most two
bits apart, one segment at least is equal, and the segment after it differs in at most two bits.
So each fingerprint gets keys of an exact segment and a codeword of the next one, and only
fingerprints that share a key can be near each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import settled, small_batches, smallest_reached, stored, text_of
from eventlens.operators.components import component_roots

MAX_DISTANCE = 2
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
CROWD = 1_000

CODE_BITS, MESSAGE_BITS = 23, 12
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
SEGMENTS = ((0, 23), (23, 23), (46, 18))


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a whole text: a bit is set if it is set in over half of the shingles' hashes.

    Words are runs of other characters than ASCII white space, with A-Z lower-cased; shingles
    are runs of ``shingle_words`` words joined by a space, repeats included. A text of fewer
    words is one shingle; one without words has the fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*(words[i:] for i in range(size)))),
        repeat(HASH_SEED),
    )
    ones = np.zeros(64, np.int64)
    for start in range(0, count, HASHES_AT_ONCE):
        some = np.fromiter(hashes, "<u8", min(HASHES_AT_ONCE, count - start))
        bits = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, text_hash, row_id, and the whole text's fingerprint as a signed long, for every row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [fingerprint(x, shingle_words) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(np.array(found, np.uint64).view(np.int64)),
                ],
                ["doc_id", "text_hash", "fingerprint"],
            )

    rows = docs.select("doc_id", "text", F.xxhash64(text_of()).alias("text_hash"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(score, f"doc_id {kind}, text_hash long, fingerprint long")
    return found.select("*", F.monotonically_increasing_id().alias("row_id"))


def _remainder(words: np.ndarray) -> np.ndarray:
    """Syndrome of 23-bit words: the remainder of dividing by the code's generator."""
    words = words.copy()
    for bit in range(CODE_BITS - 1, CODE_BITS - MESSAGE_BITS - 1, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - CODE_BITS + MESSAGE_BITS), 0)
    return words


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """For each syndrome, the only pattern of up to three flipped bits that causes it."""
    patterns = np.array(
        [sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(CODE_BITS), n)]
    )
    errors = np.zeros(1 << (CODE_BITS - MESSAGE_BITS), np.int64)
    errors[_remainder(patterns)] = patterns
    return errors


def codeword_keys(words: np.ndarray, bits: int = CODE_BITS) -> np.ndarray:
    """Codeword numbers of each word and its neighbours in the low ``bits`` bits, a row a word."""
    flips = np.array([0, *(1 << b for b in range(bits))])
    near = words[:, None] ^ flips[None, :]
    syndromes = _remainder(words)[:, None] ^ _remainder(flips)[None, :]
    return (near ^ _errors()[syndromes]) >> (CODE_BITS - MESSAGE_BITS)


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of signed 64-bit fingerprints, as (index into ``prints``, key) without repeats."""
    values = prints.view(np.uint64)
    parts = [
        ((values >> np.uint64(at)) & np.uint64((1 << bits) - 1)).astype(np.int64)
        for at, bits in SEGMENTS
    ]
    owners, keys = [], []
    for i, exact in enumerate(parts):
        near = (i + 1) % len(SEGMENTS)
        codes = np.sort(codeword_keys(parts[near], SEGMENTS[near][1]), axis=1)
        new = np.ones(codes.shape, bool)
        new[:, 1:] = codes[:, 1:] != codes[:, :-1]
        owner, at = np.nonzero(new)
        owners.append(owner)
        keys.append((i << CODE_BITS | exact[owner]) << MESSAGE_BITS | codes[owner, at])
    return np.concatenate(owners), np.concatenate(keys)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy(zero_copy_only=False)
        owner, keys = golay_keys(prints)
        yield pa.RecordBatch.from_arrays(
            [pa.array(prints[owner]), pa.array(keys)], ["fingerprint", "key"]
        )


def _close_in_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verifies the fingerprints that share a key against each other, and links each to the
    smallest that it reaches there."""
    for batch in batches:
        for prints in batch.column("prints"):
            values = np.sort(prints.values.to_numpy())
            unlike = np.bitwise_count(values.view(np.uint64)[:, None] ^ values.view(np.uint64)[None, :])
            i, j = np.nonzero(unlike <= MAX_DISTANCE)
            low = values[smallest_reached(i, j, len(values))]
            linked = low != values
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(low[linked])], ["a", "b"])


def _close_in_crowd(crowd: DataFrame) -> DataFrame:
    """Links within keys (fingerprint, key) that very many fingerprints share.

    Two fingerprints are at most two bits apart exactly when some value is within one bit of
    both. At most 65 fingerprints lie that near to a value, and each is linked to their smallest,
    so no pairs are formed.
    """
    flips = F.expr("concat(array(0L), transform(sequence(0, 63), b -> shiftleft(1L, b)))")
    near = crowd.select("fingerprint").distinct().select("fingerprint", F.explode(flips).alias("flip"))
    value = F.col("fingerprint").bitwiseXOR(F.col("flip"))
    low = F.min("fingerprint").over(Window.partitionBy("value"))
    return near.select("fingerprint", value.alias("value")).select(F.col("fingerprint").alias("a"), low.alias("b"))


def near_links(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints at most two bits apart, and no others.

    Fingerprints meet in their Golay keys and are verified there. Keys that more than ``crowd``
    of them share are verified without comparing each with each.
    """
    keyed = prints.mapInArrow(_keyed, "fingerprint long, key long")
    shared = settled(
        keyed.groupBy(F.col("key").alias("shared_key")).agg(F.count("*").alias("sharing")).where("sharing > 1")
    )
    met = keyed.join(shared, keyed.key == shared.shared_key)
    few = met.where(F.col("sharing") <= crowd).groupBy("key").agg(F.collect_list("fingerprint").alias("prints"))
    links = few.select("prints").mapInArrow(_close_in_key, "a long, b long")
    return links.union(_close_in_crowd(met.where(F.col("sharing") > crowd))).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most two bits.

    Returns doc_id, text_hash, fingerprint (16 hex digits), component_id (the smallest doc_id reachable over
    links, the row's own included) and kept, which is true for one row of each group: the one
    with the smallest doc_id. Rows without a doc_id are grouped too and stay only where their
    whole group has none. Texts without words have the fingerprint zero and are linked like any
    others. An empty table gives an empty result.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    prints = settled(
        rows.groupBy("fingerprint").agg(
            F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).alias("first")
        )
    )
    roots = component_roots(near_links(prints.select("fingerprint")))
    rooted = prints.join(roots, prints.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy(F.col("root").alias("of_root")).agg(F.min("first").alias("best"))
    best = settled(
        rooted.join(firsts, rooted.root == firsts.of_root).select(
            F.col("fingerprint").alias("of_print"), "best"
        )
    )
    return rows.join(best, rows.fingerprint == best.of_print).select(
        "doc_id",
        "text_hash",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("best.doc_id").alias("component_id"),
        (F.col("row_id") == F.col("best.row_id")).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns.

    Rows are matched by doc_id and text; of rows that are equal in both, one stays.
    """
    kept = near_duplicates(docs, shingle_words).where("kept").select(
        F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_hash")
    )
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.col("doc_id").alias("own_doc"),
        F.xxhash64(text_of()).alias("own_hash"),
    )
    staying = rows.join(
        kept, rows.own_doc.eqNullSafe(kept.of_doc) & (rows.own_hash == kept.of_hash), "left_semi"
    )
    equal = Window.partitionBy("own_doc", "own_hash").orderBy("own_hash")
    return staying.withColumn("nth", F.row_number().over(equal)).where("nth = 1").select("row.*")
