"""Near-duplicate vectors by cosine, searched through an inverted multi-index.

Vectors are scaled to length one and cut into halves, each with a codebook of its own. A pair of
codewords is a cell of the product grid, and a vector lies in the cell of its nearest codewords. A
search visits cells in the order of their distance, which is the sum of the halves' distances,
and compares the vector with all that lie there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import settled, smallest_reached, stored
from eventlens.operators.components import component_roots

FIT_ROWS = 20_000
PROBE_ROWS = 1_000
TURNS = 8
CELL_ROWS = 500
MOST_CODEWORDS = 4_096
BLOCK_ROWS = 1_024
CELLS_AT_ONCE = 1 << 22


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of a list column as rows of length one, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    # Scaled first, so that squares of very large or small components stay finite.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ words.T + (words**2).sum(axis=1)[None, :]


def fit_codebook(rows: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """k-means centres of ``rows``, starting from evenly spaced ones in the order given."""
    words = rows[np.linspace(0, len(rows) - 1, min(size, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(rows, words).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, rows)
        words[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return words


def nearest_cells(rows: np.ndarray, books: tuple[np.ndarray, np.ndarray], visits: int) -> np.ndarray:
    """The ``visits`` nearest cells of each row, nearest first.

    Visits both sorted lists of codewords together: a cell whose codewords rank i-th and j-th has
    i * j cells at least as near, so only ranks with i * j <= ``visits`` can be among the first.
    """
    half = rows.shape[1] // 2
    orders, sorted_distances = [], []
    for part, words in zip((rows[:, :half], rows[:, half:]), books):
        distances = _distances(part, words)
        order = np.argsort(distances, axis=1, kind="stable")[:, :visits]
        orders.append(order)
        sorted_distances.append(np.take_along_axis(distances, order, axis=1))
    i, j = np.meshgrid(*(np.arange(x.shape[1]) for x in orders), indexing="ij")
    i, j = (x[(i + 1) * (j + 1) <= visits] for x in (i, j))
    found, step = [], max(1, CELLS_AT_ONCE // len(i))
    for start in range(0, len(rows), step):
        at = slice(start, start + step)
        total = sorted_distances[0][at][:, i] + sorted_distances[1][at][:, j]
        first = np.argsort(total, axis=1, kind="stable")[:, :visits]
        cells = orders[0][at][:, i] * len(books[1]) + orders[1][at][:, j]
        found.append(np.take_along_axis(cells, first, axis=1))
    return np.concatenate(found)


def meeting_visits(rows: np.ndarray, cells: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """At which visit, counted from 1, each row reaches each of its ``cells``."""
    half = rows.shape[1] // 2
    first, second = (_distances(part, words) for part, words in zip((rows[:, :half], rows[:, half:]), books))
    visits = np.empty(cells.shape, np.int64)
    for k, (a, b) in enumerate(zip(first, second)):
        in_order = np.sort(b)
        for turn, (i, j) in enumerate(zip(*np.divmod(cells[k], len(b)))):
            # The small term keeps rounding from counting the cell itself as a nearer one.
            visits[k, turn] = 1 + np.searchsorted(in_order, a[i] + b[j] - a - 1e-12).sum()
    return visits


def visits_needed(
    units: np.ndarray, books: tuple[np.ndarray, np.ndarray], min_cosine: float, target_recall: float
) -> int:
    """How many cells to visit so that ``target_recall`` of the links at ``min_cosine`` are found.

    Real links may be missing from a sample, or nearly all belong to one group. So each sampled
    vector is turned towards others until their cosine is exactly ``min_cosine``, which gives the
    links that are hardest to find, along directions in which the data vary. Vectors that are near
    to each other share one vote, whatever their number.
    """
    probes, random = units[:PROBE_ROWS], np.random.default_rng(0)
    votes = 1 / np.maximum(1, (probes @ probes.T >= min_cosine).sum(axis=1))
    towards = probes[random.choice(len(probes), (len(probes), TURNS), p=votes / votes.sum())]
    # Noise gives a direction where both vectors are the same.
    towards = towards + random.normal(scale=1e-6, size=towards.shape)
    aside = towards - (towards @ probes[:, :, None]) * probes[:, None, :]
    aside /= np.maximum(np.linalg.norm(aside, axis=2, keepdims=True), 1e-12)
    turned = min_cosine * probes[:, None, :] + math.sqrt(1 - min_cosine**2) * aside
    home = nearest_cells(turned.reshape(-1, probes.shape[1]), books, 1).reshape(-1, TURNS)
    visits = meeting_visits(probes, home, books)
    met = np.cumsum(np.bincount(visits.ravel(), np.repeat(votes, TURNS)))
    return min(len(books[0]) * len(books[1]), int((met >= target_recall * met[-1]).argmax()))


def _fitted(
    vectors: DataFrame, length: int, codewords: int, min_cosine: float, target_recall: float
) -> tuple[tuple[np.ndarray, np.ndarray], int]:
    """Codebooks for the vectors of one length, and how many cells each of them visits."""
    half = length // 2
    if codewords == 1:
        return (np.zeros((1, half)), np.zeros((1, length - half))), 1
    own = vectors.where(F.size("embedding") == length)
    sample = own.orderBy("hash_a", "hash_b").select("embedding").limit(FIT_ROWS).toArrow()
    units = unit_rows(sample["embedding"].combine_chunks())
    books = (fit_codebook(units[:, :half], codewords), fit_codebook(units[:, half:], codewords))
    return books, visits_needed(units, books, min_cosine, target_recall)


def _blocks(rows: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """The rows of each cell in blocks of about ``BLOCK_ROWS``, one array for each column."""
    sizes = settled(rows.groupBy(F.col("cell").alias("of_cell")).count())
    numbered = rows.join(sizes, rows.cell == sizes.of_cell).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.ceil(F.col("count") / BLOCK_ROWS))
    )
    packed = numbered.groupBy("cell", "block").agg(F.collect_list(F.struct(*columns)).alias("rows"))
    return packed.select(F.col("cell").alias(f"{name}_cell"), F.col("rows").alias(name))


def _compare(min_cosine: float):
    """Compares a block of visitors with a block of the members of a cell that they visit."""

    def columns(rows: pa.StructArray) -> tuple[np.ndarray, ...]:
        return (
            rows.field("node").to_numpy(), rows.field("copies").to_numpy(), unit_rows(rows.field("embedding")),
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                visitors, members = batch.column("visitors")[k].values, batch.column("members")[k].values
                cell = batch.column("members_cell")[k].as_py()
                v, v_copies, v_rows = columns(visitors)
                m, m_copies, m_rows = columns(members)
                linked = (v_rows @ m_rows.T >= min_cosine) & (v[:, None] != m[None, :])
                v_links, m_links = linked @ m_copies, np.zeros(len(m), np.int64)
                i, j = np.nonzero(linked)
                if not len(i):
                    continue
                # A member that visits the visitor's own cell counts the link there.
                home = visitors.field("home").to_numpy()
                away = np.nonzero(home[i] != cell)[0]
                visits = members.field("visits").flatten().to_numpy().reshape(len(m), -1)
                step = max(1, CELLS_AT_ONCE // visits.shape[1])
                for start in range(0, len(away), step):
                    pick = away[start : start + step]
                    unseen = pick[(visits[j[pick]] != home[i[pick], None]).all(axis=1)]
                    np.add.at(m_links, j[unseen], v_copies[i[unseen]])
                nodes, at = np.unique(np.concatenate([v, m]), return_inverse=True)
                links = np.bincount(at, np.concatenate([v_links, m_links]), len(nodes)).astype(np.int64)
                root = nodes[smallest_reached(at[i], at[len(v) + j], len(nodes))]
                some = (links > 0) | (root != nodes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[some]) for x in (nodes, links, root)], ["node", "links", "root"]
                )

    return compare


def near_vectors(
    embeddings: DataFrame, min_cosine: float = 0.95, target_recall: float = 0.995
) -> DataFrame:
    """Links all vectors with a cosine of at least ``min_cosine`` and groups them.

    Only vectors of the same length are compared, and each length has cells of its own. Equal
    vectors are searched for once and count as often as they occur. The codebooks are fitted on at
    most ``FIT_ROWS`` vectors picked by their hash; every vector is indexed. The number of cells to
    visit is the least that finds ``target_recall`` of made-up neighbours, at a cosine of
    ``min_cosine``, of ``PROBE_ROWS`` sampled vectors. Each link found is verified in double
    precision, so none is below ``min_cosine``. Large cells are compared block by block, and only
    counts of links and each block's groups leave a task, never pairs.

    Returns vec_id, n_links (other rows linked directly), component_id (smallest vec_id reachable)
    and kept (whether that is the row's own). A vector that is null, zero, or holds null or
    non-finite components, or that has no vec_id links with nothing.
    """
    # Each vector is copied to the cells that it visits, so single precision stays as it is.
    given = embeddings.schema["embedding"].dataType.simpleString()
    kind = given if given == "array<float>" else "array<double>"
    rows = embeddings.select("vec_id", F.col("embedding").cast(kind).alias("embedding"))
    usable = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
        & F.col("vec_id").isNotNull(),
        F.lit(False),
    )
    # The hash takes -0.0 and 0.0 for different values, which adding zero makes equal.
    same = F.transform("embedding", lambda x: x + F.lit(0.0))
    rows = rows.select(
        "vec_id",
        "embedding",
        usable.alias("usable"),
        F.xxhash64(same).alias("hash_a"),
        F.xxhash64(F.lit(1), same).alias("hash_b"),
    )
    vectors = stored(
        rows.where("usable")
        .groupBy("hash_a", "hash_b")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    grids, n_cells = {}, 0
    for length, count in vectors.groupBy(F.size("embedding")).count().collect():
        codewords = min(MOST_CODEWORDS, max(1, round(math.sqrt(count / CELL_ROWS))))
        grids[length] = (n_cells, *_fitted(vectors, length, codewords, min_cosine, target_recall))
        n_cells += codewords**2

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("embedding"))
            for length in lengths.unique().to_pylist():
                part = batch.filter(pc.equal(lengths, length))
                first, books, visits = grids[length]
                cells = first + nearest_cells(unit_rows(part.column("embedding")), books, visits)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(cells[:, 0]), pa.array(list(cells), pa.list_(pa.int64()))],
                    [*part.schema.names, "home", "visits"],
                )

    indexed = vectors.select("node", "copies", "embedding").mapInArrow(
        index, f"node long, copies long, embedding {kind}, home long, visits array<long>"
    )
    members = _blocks(indexed.withColumn("cell", F.col("home")), "members", ["node", "copies", "embedding", "visits"])
    visitors = _blocks(
        indexed.select("node", "copies", "embedding", "home", F.explode("visits").alias("cell")),
        "visitors",
        ["node", "copies", "embedding", "home"],
    )
    found = stored(
        visitors.join(members, visitors.visitors_cell == members.members_cell)
        .select("members_cell", "visitors", "members")
        .mapInArrow(_compare(min_cosine), "node long, links long, root long"),
        "vector-links",
    )
    counts = found.groupBy(F.col("node").alias("linked")).agg(F.sum("links").alias("links"))
    roots = component_roots(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    grouped = settled(
        vectors.select("hash_a", "hash_b", "node", "first_id", "copies")
        .join(roots.select(F.col("node").alias("rooted"), "root"), F.col("node") == F.col("rooted"), "left")
        .join(counts, F.col("node") == counts.linked, "left")
        .select(
            F.col("hash_a").alias("of_a"), F.col("hash_b").alias("of_b"), "first_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("root"),
        )
    )
    firsts = grouped.groupBy(F.col("root").alias("of_root")).agg(F.min("first_id").alias("component_id"))
    results = settled(grouped.join(firsts, grouped.root == firsts.of_root))
    return (
        rows.drop("embedding")
        .join(results, (rows.hash_a == results.of_a) & (rows.hash_b == results.of_b) & rows.usable, "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
            F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )
