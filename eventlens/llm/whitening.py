"""Whitening vectors on a grid: centred, turned onto their principal components, of unit variance.

Many vectors are equal once their components are whole numbers. Equal ones are grouped first, so
that the sums, the covariance and the projection each handle a distinct vector once, weighted by
its number of copies; the rows then find their whitened vector by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import small_batches, stored

# Directions with less than this share of the greatest variance have none but rounding errors.
LEAST_VARIANCE = 1e-12


@dataclass
class Whitening:
    """What ``count`` vectors of one length teach: their sums and principal directions."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``count`` times the distance from the mean, in exact whole numbers."""
        return self.count * x - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) / self.count @ self.directions / np.sqrt(self.variances)


def _same_length(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows of ``batches`` whose ``column`` is equally long, with that column as a matrix."""
    for batch in small_batches(batches, column):
        lengths = pc.list_value_length(batch.column(column)).to_numpy(zero_copy_only=False)
        for length in np.unique(lengths[lengths > 0]):
            rows = batch if (lengths == length).all() else batch.filter(pa.array(lengths == length))
            yield rows, rows.column(column).flatten().to_numpy().reshape(-1, length)


def _totals(
    groups: DataFrame, column: str, kind: str, part: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> dict[int, np.ndarray]:
    """For each vector length, the sum over all rows of ``part(weights, matrix)``.

    A task sums its own rows first; Spark adds the tasks' sums, so the driver gets one sum.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for rows, matrix in _same_length(batches, column):
            own = part(rows.column("weight").to_numpy(), matrix).ravel()
            length = matrix.shape[1]
            found[length] = found[length] + own if length in found else own
        values = [v.tolist() for v in found.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.int32()), pa.array(values, pa.list_(pa.from_numpy_dtype(kind)))],
            ["length", "sums"],
        )

    sql = {"int64": "long", "float64": "double"}[kind]
    tasks = groups.select("weight", column).mapInArrow(run, f"length int, sums array<{sql}>")
    table = (
        tasks.select("length", F.posexplode("sums").alias("place", "value"))
        .groupBy("length", "place")
        .agg(F.sum("value").alias("value"))
        .orderBy("length", "place")
        .toArrow()
    )
    lengths, values = table["length"].to_numpy(), table["value"].to_numpy()
    return {int(n): values[lengths == n] for n in np.unique(lengths)}


def fit(groups: DataFrame, components: int) -> dict[int, Whitening]:
    """Learns the whitening of each vector length from ``groups`` (x, weight)."""
    sums = _totals(groups, "x", "int64", lambda w, x: np.append(w @ x, w.sum()))
    # The last entry belongs to the count, so the sums of length n have n + 1 entries.
    known = {n: (int(s[-1]), s[:-1]) for n, s in sums.items()}

    def products(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
        count, total = known[x.shape[1]]
        centred = (count * x - total) / count
        return (centred * weights[:, None]).T @ centred

    learned = {}
    for length, flat in _totals(groups, "x", "float64", products).items():
        count, total = known[length]
        covariance = flat.reshape(length, length) / count
        variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
        best = np.argsort(-variances, kind="stable")[:components]
        best = best[variances[best] > LEAST_VARIANCE * max(variances.max(), 0)]
        learned[length] = Whitening(
            count, total, variances[best], directions[:, best],
            variances[best] / max(np.trace(covariance), np.finfo(float).tiny),
        )
    return learned


def whiten(vectors: DataFrame, column: str = "x", components: int = 32, by_copies: bool = True) -> DataFrame:
    """Whitens the whole-number vectors in ``column``, an array of longs.

    The fit weights each distinct vector by its number of copies, or by one without
    ``by_copies``. Returns a row for each vector and component, with the vector's own row as the
    struct ``row``: component (from 1, by falling variance), n (total weight of the fit),
    deviation (sum over the dimensions of (n * x - sum)², exact), whitened, explained (the
    component's share of the variance) and identity_error (how far the covariance of all whitened
    vectors is from the identity at most).

    Vectors that are null or hold a null are left out. Each vector length is a space of its own
    with its own fit. Components without variance can't be scaled and have no rows, so equal
    vectors alone, a single one or empty ones give none.
    """
    x = F.col(column)
    known = vectors.where(F.forall(x, lambda c: c.isNotNull()))
    weight = F.count(F.lit(1)) if by_copies else F.lit(1).cast("long")
    groups = stored(known.groupBy(x.alias("x")).agg(weight.alias("weight")), "distinct-vectors")
    learned = fit(groups, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, matrix in _same_length(batches, "x"):
            model = learned[matrix.shape[1]]
            # Python's whole numbers, since squares of n * x soon pass 64 bits.
            deviation = (model.centred(matrix).astype(object) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    *rows.columns,
                    pa.array(deviation.tolist(), pa.decimal128(38, 0)),
                    pa.array(model.apply(matrix).tolist(), pa.list_(pa.float64())),
                ],
                ["x", "weight", "deviation", "whitened"],
            )

    layout = "x array<long>, weight long, deviation decimal(38,0), whitened array<double>"
    white = stored(groups.mapInArrow(project, layout), "whitened-vectors")
    models = {length: m for length, m in learned.items() if len(m.variances)}
    rows = [
        (length, m.count, m.explained.tolist(), error)
        for length, m in models.items()
        for error in [_identity_error(white, length, m)]
    ]
    fits = vectors.sparkSession.createDataFrame(
        rows, "length int, n long, explained array<double>, identity_error double"
    )
    own = known.select(F.struct(*[known[c] for c in known.columns]).alias("row"), x.alias("own_x"))
    # One row for each vector length.
    joined = own.join(white, own.own_x == white.x).join(F.broadcast(fits), F.size("x") == F.col("length"))
    return joined.select(
        "row", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("place", "whitened_value")
    ).select(
        "row",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("whitened_value").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"),
        "identity_error",
    )


def _identity_error(white: DataFrame, length: int, model: Whitening) -> float:
    """Largest difference between the identity and the covariance of the whitened vectors."""
    # A column of ones next to the vectors gives their sums along with their products.
    with_one = lambda w: np.column_stack([w, np.ones(len(w))])
    own = white.where(F.size("x") == length)
    flat = _totals(own, "whitened", "float64", lambda n, w: (with_one(w) * n[:, None]).T @ with_one(w))
    size = len(model.variances) + 1
    products = flat[size - 1].reshape(size, size) / model.count
    covariance = products[:-1, :-1] - np.outer(products[-1, :-1], products[-1, :-1])
    return float(np.abs(covariance - np.eye(size - 1)).max())
