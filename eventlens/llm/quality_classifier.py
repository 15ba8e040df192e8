"""Text quality by histogram gradient-boosted trees over statistics of a document."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import small_batches, text_of

MOST_LABELLED = 20_000

# Characters whose share of a text is counted; letters of other scripts count as "other".
GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "space": b" \t",
    "newline": b"\n\r",
    "stop": b".,;:",
    "call": b"!?",
    "bar": b"|",
    "bracket": b"()[]{}<>",
    "quote": b"\"'`",
    "symbol": b"#$%&*+/=@\\^_~-",
    "other": bytes(range(128, 256)),
}
_OF_BYTE = np.full(256, len(GROUPS))
for _i, _members in enumerate(GROUPS.values()):
    _OF_BYTE[list(_members)] = _i
STATISTICS = (
    *GROUPS, "control", "log_bytes", "log_words", "word_length", "distinct_words", "commonest_word",
    "repeated_next", "repeated_after_next", "distinct_pairs", "line_length", "distinct_lines",
    "unmarked_words",
)


def statistics(text: str | None) -> np.ndarray:
    """The numbers in ``STATISTICS`` for a whole text; all of them 0 for a null or empty one."""
    out = np.zeros(len(STATISTICS))
    data = (text or "").encode()
    if not data:
        return out
    counts = np.bincount(_OF_BYTE, np.bincount(np.frombuffer(data, np.uint8), minlength=256), len(GROUPS) + 1)
    words, lines = data.lower().split(), data.split(b"\n")
    n = max(1, len(words))
    pairs = len(set(zip(words, words[1:])))
    out[: len(counts)] = counts / len(data)
    out[len(counts) :] = (
        np.log1p(len(data)),
        np.log1p(len(words)),
        sum(map(len, words)) / n,
        len(set(words)) / n,
        max(Counter(words).values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n,
        sum(map(eq, words, words[2:])) / n,
        pairs / max(1, n - 1),
        len(data) / len(lines),
        len(set(lines)) / len(lines),
        sum(map(bytes.isalpha, words)) / n,
    )
    return out


@dataclass
class Trees:
    """Boosted trees in flat arrays: node i of tree t is at [t, i], its children at 2i+1 and 2i+2.

    A row goes left where its feature is at most the threshold. All trees are complete, so each
    row takes ``depth`` steps in each tree, and a leaf's value is added to the row's log odds.
    """

    prior: float
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        tree, at = np.arange(len(self.feature)), np.zeros((len(rows), len(self.feature)), np.int64)
        for _ in range(self.depth):
            seen = np.take_along_axis(rows, self.feature[tree, at], axis=1)
            at = 2 * at + 1 + (seen > self.threshold[tree, at])
        odds = self.prior + self.value[tree, at - (1 << self.depth) + 1].sum(axis=1)
        return 1 / (1 + np.exp(-odds))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
    bins: int = 64, least: float = 1.0,
) -> Trees:
    """Boosts trees on the log loss; splits are sought among ``bins`` quantiles of each feature."""
    labels = labels.astype(float)
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    prior = float(np.log(share / (1 - share)))
    inner, leaves = (1 << depth) - 1, 1 << depth
    model = Trees(
        prior, depth, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves))
    )
    if len(set(labels)) < 2:
        return model
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges.T, rows.T)], axis=1)
    odds = np.full(len(rows), prior)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            width, first = 1 << level, (1 << level) - 1
            best = np.full(width, 1e-9)
            for f in range(rows.shape[1]):
                slot = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(slot, w, width * bins).reshape(width, bins).cumsum(axis=1) for w in (slope, bend))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + least) + (all_g - g) ** 2 / (all_h - h + least) - all_g**2 / (all_h + least)
                gain[(h < least) | (all_h - h < least)] = 0
                at = gain[:, :-1].argmax(axis=1)
                top = gain[np.arange(width), at]
                better = top > best
                best[better] = top[better]
                model.feature[t, first : first + width][better] = f
                model.threshold[t, first : first + width][better] = edges[at[better], f]
            seen = rows[np.arange(len(rows)), model.feature[t, node]]
            node = 2 * node + 1 + (seen > model.threshold[t, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, leaves) for w in (slope, bend))
        model.value[t] = rate * g / (h + least)
        odds += model.value[t, leaf]
    return model


def train(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> Trees:
    """Fits trees to ``labels`` (doc_id, label) of the documents in ``docs``.

    At most ``most_labelled`` labelled documents are used, picked by a hash of their ids, so the
    choice does not depend on how the tables are stored. Only their statistics reach the driver.
    Labels that are null or have no document are left out; without both labels present, every
    document scores the share of label 1, or one half.
    """
    chosen = (
        labels.where("doc_id is not null and label is not null")
        .select(F.col("doc_id").alias("labelled_id"), "label")
        .orderBy(F.xxhash64("doc_id"), "labelled_id", "label")
        .limit(most_labelled)
    )
    texts = docs.select("doc_id", text_of().alias("text"))
    # Bounded by most_labelled, so every task can hold it.
    picked = texts.join(F.broadcast(chosen), texts.doc_id == chosen.labelled_id).select("label", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [statistics(x).tolist() for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").cast(pa.int32()), pa.array(found, pa.list_(pa.float64()))], ["label", "found"]
            )

    table = picked.mapInArrow(measure, "label int, found array<double>").toArrow()
    rows = np.array(table["found"].to_pylist(), float).reshape(-1, len(STATISTICS))
    order = np.lexsort(rows.T)  # sums must not depend on the order in which tasks end
    return fit_trees(rows[order], table["label"].to_numpy()[order])


def score(docs: DataFrame, model: Trees) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with its ``score``: 0 to 1, higher is better."""

    def run(column: pa.Array) -> pa.Array:
        found = np.stack([statistics(x) for x in column.to_pylist()]) if len(column) else np.zeros((0, len(STATISTICS)))
        return pa.array(model.scores(found))

    scored = F.arrow_udf(run, "double")
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), scored(text_of()).alias("score"))
