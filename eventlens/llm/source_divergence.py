"""How far the sources of a language differ in the words they use.

Each source is a tree over the language's terms: a leaf is a term's count, a node the pair of its
two halves. Equal subtrees are one node, also between sources. Two sources are compared by going
down both trees together, and a pair of nodes met more than once is priced once.

Terms are dealt to segments by their hash, so one task holds one segment of all sources, however
long the language's list of terms is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import small_batches, stored, text_of

SCALE = 1_000_000_000
SMOOTHING = 5
CELLS = 1 << 20
MOST_ENTRIES = 200_000
MOST_BYTES = 64 << 20

# Bytes of a text as its terms see them: ASCII letters in lower case, other ASCII as spaces.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).translate(
    bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
)

TALLY = "lang string, source string, term string, count long, docs long"
FOUND = "lang string, source string, part string, item string, value long"


def tally_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the terms in ``text``, and of the texts with them, for each language and source.

    A source's row without a term tells that it occurs. Counts are passed on and started anew
    once they hold many terms or stem from much text, which bounds the memory.
    """
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, texts) in found.items():
            n = len(counts) + 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(lang, n),
                    pa.repeat(source, n),
                    pa.array([None, *counts], pa.binary()).cast(pa.string()),
                    pa.array([0, *counts.values()], pa.int64()),
                    pa.array([0, *map(texts.__getitem__, counts)], pa.int64()),
                ],
                ["lang", "source", "term", "count", "docs"],
            )
        found.clear()

    read = 0
    for batch in small_batches(batches):
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            terms = text.translate(_LETTERS).split()
            counts, texts = found.setdefault((lang, source), (Counter(), Counter()))
            counts.update(terms)
            texts.update(set(terms))
        read += batch.column("text").nbytes
        if read > MOST_BYTES or sum(len(c) for c, _ in found.values()) > MOST_ENTRIES:
            yield from passed_on()
            read = 0
    yield from passed_on()


def smoothed_share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * count / total) in whole numbers, for 0 <= count <= total.

    Divides three digits at a time, so that nothing passes 64 bits.
    """
    share, rest = np.zeros_like(count), count
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return share + 1


@dataclass
class Forest:
    """Trees over equally many leaves that share their equal nodes.

    ``roots`` holds each tree's root. ``levels`` lists, from the roots' children down, the left and
    the right child of every node. ``counts`` are the leaves' values, -1 for a leaf without a term.
    """

    roots: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]
    counts: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Forest:
        """A tree for each row of ``counts``."""
        width = 1 << max(0, counts.shape[1] - 1).bit_length()
        padded = np.full((len(counts), width), -1, np.int64)
        padded[:, : counts.shape[1]] = counts
        values, nodes = np.unique(padded, return_inverse=True)
        nodes, size, levels = nodes.reshape(padded.shape), len(values), []
        while nodes.shape[1] > 1:
            pairs, parents = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            levels.insert(0, np.divmod(pairs, size))
            nodes, size = parents.reshape(len(nodes), -1), len(pairs)
        return cls(nodes[:, 0], levels, values)

    def compare(self, one: int, others: np.ndarray, totals: np.ndarray) -> Comparison:
        """Prices the tree ``one`` against each of ``others``; ``totals`` are the shares' divisors."""
        pair = np.arange(len(others))
        left, right = np.full(len(others), self.roots[one]), self.roots[others]
        steps = []
        for lower, upper in self.levels:
            # Both halves of all node pairs; the same pair of nodes in the same two trees is one.
            size = int(max(lower.max(), upper.max())) + 1
            keys = np.concatenate(
                [(pair * size + half[left]) * size + half[right] for half in (lower, upper)]
            )
            met, place = np.unique(keys, return_inverse=True)
            steps.append(place.reshape(2, -1))
            rest, right = np.divmod(met, size)
            pair, left = np.divmod(rest, size)
        count, other = self.counts[left], self.counts[right]
        more = smoothed_share(np.maximum(count, 0) + SMOOTHING, np.full(len(pair), totals[one]))
        more -= smoothed_share(np.maximum(other, 0) + SMOOTHING, totals[others][pair])
        return Comparison(steps, np.where(count >= 0, more, 0), count)


@dataclass
class Comparison:
    """Priced pairs of leaves: how much larger the first tree's share is, and its count. ``steps``
    leads from the node pairs of each level to the pairs of their halves."""

    steps: list[np.ndarray]
    more: np.ndarray
    count: np.ndarray

    def distances(self) -> np.ndarray:
        """Summed absolute differences of each compared pair of trees."""
        prices = np.abs(self.more)
        for lower, upper in reversed(self.steps):
            prices = prices[lower] + prices[upper]
        return prices

    def leaves(self) -> np.ndarray:
        """The pair of leaves at each place of the first compared pair of trees."""
        places = np.zeros(1, np.int64)
        for lower, upper in self.steps:
            places = np.stack([lower[places], upper[places]], axis=1).ravel()
        return places


def _audit_segment(top: int):
    """Prices one segment of a language's terms for all its sources."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        is_source = pc.is_null(table["term"])
        sources = table.filter(is_source).sort_by("source")
        names = sources["source"].combine_chunks()
        terms = table.filter(pc.invert(is_source))
        words = pc.unique(terms["term"])
        words = words.take(pc.sort_indices(words))
        counts = np.zeros((len(names) + 1, len(words)), np.int64)
        at = [pc.index_in(terms[c], value_set=v).to_numpy() for c, v in (("source", names), ("term", words))]
        counts[at[0], at[1]] = terms["count"].to_numpy()
        # The last tree is the whole language's.
        counts[-1] = counts.sum(axis=0)
        own = sources["count"].to_numpy()
        totals = np.append(own, own.sum()) + SMOOTHING * table["terms"][0].as_py()
        forest, whole = Forest.of(counts), len(names)
        names, found = names.to_pylist(), []
        for one, name in enumerate(names):
            others = np.arange(one + 1, len(names))
            if len(words) and len(others):
                distances = forest.compare(one, others, totals).distances().tolist()
            else:
                distances = [0] * len(others)
            for other, value in zip(others.tolist(), distances):
                found += [(name, "pair", names[other], value), (names[other], "pair", name, value)]
            if len(words):
                priced = forest.compare(one, np.array([whole]), totals)
                gain = np.where(priced.count > 0, priced.more, 0)[priced.leaves()]
                best = np.argsort(-gain, kind="stable")[:top]
                found += [(name, "term", words[int(i)].as_py(), int(gain[i])) for i in best if gain[i] > 0]
        columns = list(zip(*found)) or [[]] * 4
        lang = pa.repeat(table["lang"][0], len(found))
        types = (pa.string(), pa.string(), pa.string(), pa.int64())
        return pa.table(
            [lang, *(pa.array(c, t) for c, t in zip(columns, types))],
            names=["lang", "source", "part", "item", "value"],
        )

    return run


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Compares the sources of each language by how often they use its terms.

    A term is a run of characters other than ASCII non-letters, with A-Z lower-cased. A language
    keeps the terms found in at least ``min_docs`` of its documents. A source's share of a term is
    1 + floor(10^9 * (count + 5) / (all counts + 5 * terms)). Null languages, sources and texts
    are read as empty.

    Returns lang, source, part, item, value and rank (from 1, by falling value, then by item).
    Part ``pair`` lists every other source of the language with the sum of the shares' absolute
    differences; part ``term`` lists the ``top`` terms that the source uses more than its language
    does, with the difference. A source without terms is compared like any other.
    """
    texts = docs.select(
        text_of("lang").alias("lang"), text_of("source").alias("source"), text_of().cast("binary").alias("text")
    )
    tallied = (
        texts.mapInArrow(tally_terms, TALLY)
        .groupBy("lang", "source", "term")
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    )
    in_docs = F.sum("docs").over(Window.partitionBy("lang", "term"))
    kept = stored(
        tallied.select("lang", "source", "term", "count", in_docs.alias("in_docs"))
        .where(F.col("term").isNull() | (F.col("in_docs") >= min_docs))
        .drop("in_docs"),
        "terms-of-sources",
    )
    sources = kept.groupBy("lang", "source").agg(F.sum("count").alias("count"))
    langs = (
        kept.groupBy("lang")
        .agg(F.count_distinct("term").alias("terms"), F.count_distinct("source").alias("sources"))
        .select("lang", "terms", F.ceil((F.col("terms") * F.col("sources") + 1) / CELLS).alias("segments"))
    )
    every_segment = F.explode(F.sequence(F.lit(0).cast("long"), F.col("segments") - 1))
    laid = (
        kept.where("term is not null")
        .join(langs, "lang")
        .select("lang", F.expr("pmod(xxhash64(term), segments)").alias("segment"), "source", "term", "count", "terms")
        .union(
            sources.join(langs, "lang").select(
                "lang", every_segment.alias("segment"), "source", F.lit(None).cast("string"), "count", "terms"
            )
        )
    )
    # Dealt by both columns; the join above may have put each language into one task.
    segments = laid.repartition("lang", "segment").groupBy("lang", "segment")
    found = segments.applyInArrow(_audit_segment(top), FOUND)
    group = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (
        found.groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .select("*", F.row_number().over(group).alias("rank"))
        .where((F.col("part") == "pair") | (F.col("rank") <= top))
    )
