"""Packing tokenized documents into sequences of a fixed window with little padding."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlens.llm.common import settled, small_batches, stored
from eventlens.llm.token_ids import token_ids

ROUNDS = 300
PIECE = "doc_id {}, start long, length long, ids binary, doc_tokens long"


def combinations(window: int, depth: int = 3) -> np.ndarray:
    """All ways to fill ``window`` with two or, at ``depth`` 3, three lengths; 0 is no length."""
    low = np.arange(1, window // 2 + 1)
    found = [np.stack([low, window - low, np.zeros_like(low)], axis=1)]
    if depth >= 3:
        a, b = np.meshgrid(np.arange(1, window // 3 + 1), low, indexing="ij")
        c = window - a - b
        fits = (b >= a) & (c >= b)
        found.append(np.stack([a[fits], b[fits], c[fits]], axis=1))
    return np.concatenate(found)


def repeat_counts(histogram: np.ndarray, ways: np.ndarray) -> np.ndarray:
    """How often to repeat each combination so that the lengths used come close to ``histogram``.

    Solves min |A x - h| over x >= 0, where A counts each length in each combination, by
    multiplicative updates, which never leave the feasible set or raise the error. ``histogram``
    is indexed by length; its first entry belongs to no length and is ignored.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0
    target = wanted[ways].sum(axis=1)
    counts = np.where((wanted[ways] > 0).sum(axis=1) == (ways > 0).sum(axis=1), 1.0, 0.0)
    ways, live = ways[counts > 0], counts > 0
    target, x = target[live], counts[live]
    for _ in range(ROUNDS):
        used = sum(np.bincount(part, x, len(wanted)) for part in ways.T)
        used[0] = 0
        x *= target / np.maximum(used[ways].sum(axis=1), 1e-12)
    counts[live] = x
    return counts


@dataclass
class Plan:
    """Where the n-th piece of each length goes.

    Runs are sorted by (length, first): pieces ``first`` and up to the next run of ``length`` go
    to sequences ``sequence``, ``sequence`` + 1 and so on, at ``offset``. Those from ``left`` of
    their length on lie end to end from position ``base`` of a stream cut every ``window`` ids,
    whose first sequence is ``packed``.
    """

    window: int
    runs: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    left: np.ndarray
    base: np.ndarray
    packed: int
    sequences: int

    def place(self, length: int, rank: int) -> list[tuple[int, int, int]]:
        """Sequence, offset and length of each part of a piece; only a leftover can have two."""
        if rank < self.left[length]:
            run = int(np.searchsorted(self.runs, length << 44 | rank, "right")) - 1
            first = int(self.runs[run]) & ((1 << 44) - 1)
            return [(int(self.sequence[run]) + rank - first, int(self.offset[run]), length)]
        at = int(self.base[length]) + (rank - int(self.left[length])) * length
        sequence, offset = divmod(at, self.window)
        fits = min(length, self.window - offset)
        parts = [(self.packed + sequence, offset, fits)]
        return parts + [(self.packed + sequence + 1, 0, length - fits)] * (fits < length)


def make_plan(histogram: np.ndarray, window: int, depth: int = 3) -> Plan:
    """A plan for pieces shorter than ``window``, of which ``histogram`` counts each length.

    The solved repeat counts are rounded up, largest first, as far as pieces are left. What
    remains is packed greedily end to end, where a piece that crosses a window's end is cut.
    """
    ways = combinations(window, depth)
    solved = repeat_counts(histogram, ways)
    left, used = histogram.astype(np.int64), np.zeros(window, np.int64)
    runs, packed = [], 0
    for i in np.argsort(-solved, kind="stable"):
        if solved[i] < 1e-3:
            break
        parts = [int(x) for x in ways[i] if x]
        times = min(int(np.ceil(solved[i])), *(int(left[x]) // parts.count(x) for x in parts))
        offset = 0
        for part in parts if times else ():
            runs.append((part << 44 | int(used[part]), packed, offset))
            used[part] += times
            left[part] -= times
            offset += part
        packed += times
    runs = np.array(sorted(runs), np.int64).reshape(-1, 3)
    ends = np.cumsum(left * np.arange(window))
    base = np.concatenate([[0], ends[:-1]])
    sequences = packed + -(-int(ends[-1]) // window)
    return Plan(window, *runs.T, used, base, packed, sequences)


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, window: int) -> DataFrame:
    """Every document's ids and ``end_id``, cut into whole windows and a shorter rest.

    ``part`` and ``nth`` number the pieces of a length within the task that made them.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = token_ids(tokenizer), TaskContext.get().partitionId()
        counts = np.zeros(window + 1, np.int64)
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
                ids = encoder.encode(text) + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    length = min(window, total - start)
                    own = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, length, own, total, part, int(counts[length])))
                    counts[length] += 1
            columns = [pa.array(x, f.type) for x, f in zip(zip(*rows), schema)]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    layout = PIECE.format(kind) + ", part int, nth long"
    schema = to_arrow_schema(StructType.fromDDL(layout))
    return docs.select("doc_id", "text").mapInArrow(cut, layout)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 0, window: int = 1024, depth: int = 3
) -> DataFrame:
    """Packs the token ids of all documents into sequences of at most ``window`` ids.

    Documents are cut into whole windows, each a sequence of its own, and a shorter rest. The
    rests' lengths are counted, ``make_plan`` solves which lengths to combine, and every rest finds
    its place from its number among those of its length. Only the histogram of lengths and the
    plan pass through the driver, and their size depends on ``window`` alone.

    Returns one row a piece: doc_id, start (the document's ids before it), length, ids (unsigned
    32-bit little-endian), doc_tokens (with the end id), sequence_id and offset. Every id lies in
    exactly one piece and offsets have no gaps. A null or empty text has its end id only.
    """
    pieces = stored(document_pieces(docs, tokenizer, end_id, window), "pieces")
    rests = pieces.where(F.col("length") < window)
    by_task = settled(rests.groupBy("length", "part").count())
    histogram = np.zeros(window, np.int64)
    for length, count in by_task.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = count
    plan = make_plan(histogram, window, depth)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = settled(
        by_task.select(
            F.col("length").alias("of_length"),
            F.col("part").alias("of_part"),
            F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"),
        )
    )
    ranked = rests.join(offsets, (rests.length == offsets.of_length) & (rests.part == offsets.of_part))
    ranked = ranked.select(*pieces.columns[:5], (F.col("nth") + F.col("before")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in zip(*(x.to_pylist() for x in batch.columns)):
                doc_id, start, length, ids, total, rank = row
                done = 0
                for sequence, offset, own in plan.place(length, rank):
                    part = ids[4 * done : 4 * (done + own)]
                    rows.append((doc_id, start + done, own, part, total, sequence, offset))
                    done += own
            columns = [pa.array(x, f.type) for x, f in zip(zip(*rows), schema)]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    whole = pieces.where(F.col("length") == window).select(
        *pieces.columns[:5],
        (F.lit(plan.sequences) + F.shiftleft(F.col("part").cast("long"), 33) + F.col("nth")).alias(
            "sequence_id"
        ),
        F.lit(0).cast("long").alias("offset"),
    )
    schema = to_arrow_schema(whole.schema)
    return whole.union(ranked.mapInArrow(place, whole.schema))
