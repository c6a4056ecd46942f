"""Near-duplicate vectors by cosine, searched within the cells of a spherical k-means.

Centroids are fitted on a bounded sample of the vectors; every vector then belongs to the cell
of its nearest centroid. Similar vectors may lie on both sides of a border between cells.
If two vectors have a cosine of ``least`` or more, each is close to the border between their
cells, by a distance that follows from ``least``. So a vector must meet every cell whose border is
that close, and no pair is missed.

Cells, neighbours side by side, are dealt into blocks of at most about ``block`` vectors. A task compares two
blocks, and a vector is sent once to each block that it must meet, however many of its cells are
near. So vectors without structure, which are near most borders, cost a copy for each block and
not for each cell, and a cell with a great part of all vectors becomes many tasks. Tasks multiply
small tiles of their blocks, in single precision with a margin to see where there may be a link and
then in double precision, so their memory depends on ``block`` alone.

Tasks return no pairs, only each vector's number of links and its group within the task; groups
are then joined over all tasks, and the vector with the smallest id stands for its group.

Null vectors, zero vectors, and those with null or non-finite components link with nothing. Vectors
are compared with those of their own length, and each length has centroids of its own. Ids are whole numbers and unique; a
repeated id counts its rows as one vector's. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.operators.graph import connected_components
from gridflow.session import fresh_dir

LINKS = "id long, n long, group long"


#: Vectors on each side of one matrix product, and vectors assigned to cells at once.
TILE = 2048
#: Components that a block may hold, so that blocks of long vectors fit in memory too.
BLOCK_COMPONENTS = 1 << 22


def unit_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a usable vector, and these vectors scaled to length 1; all have ``size`` components."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    with np.errstate(all="ignore"):
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    good = np.isfinite(vectors).all(axis=1)
    return np.flatnonzero(good), vectors[good]


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """Unit centroids; a cell that loses all its vectors keeps its centroid."""
    rng = np.random.default_rng(seed)
    centroids = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)].copy()
    for _ in range(rounds):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centroids)
    return centroids


def _groups(close: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column reaches over true entries."""
    while True:
        rows = np.minimum(left, np.where(close, right, np.iinfo(np.int64).max).min(axis=1))
        columns = np.minimum(right, np.where(close, rows[:, None], np.iinfo(np.int64).max).min(axis=0))
        if (rows == left).all() and (columns == right).all():
            return rows, columns
        left, right = rows, columns


def _side_by_side(centroids: np.ndarray) -> np.ndarray:
    """The centroids in an order in which each is followed by the most similar one that is left."""
    similar, order = centroids @ centroids.T, [0]
    similar[:, 0] = -np.inf
    while len(order) < len(centroids):
        order.append(int(similar[order[-1]].argmax()))
        similar[:, order[-1]] = -np.inf
    return centroids[order]


def block_links(ids: np.ndarray, units: np.ndarray, left: np.ndarray, right: np.ndarray, least: float,
                tile: int = TILE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``id, n, group`` of the links between two blocks, or within one if both are the same.

    Blocks are given by their rows. A group's name can change from tile to tile; such changes are
    returned as rows without links, so that the rows together connect all that is linked.
    """
    within = left is right
    rough = units.astype(np.float32)
    links, groups, renamed = np.zeros(len(ids), np.int64), ids.copy(), []
    for i in range(0, len(left), tile):
        for j in range(i if within else 0, len(right), tile):
            rows, columns = left[i : i + tile], right[j : j + tile]
            near = rough[rows] @ rough[columns].T >= least - 1e-4
            if not near.any():
                continue
            rows, columns = rows[near.any(axis=1)], columns[near.any(axis=0)]
            close = units[rows] @ units[columns].T >= least
            close &= ids[rows][:, None] != ids[columns]
            links[rows] += close.sum(axis=1)
            if not within or i != j:
                links[columns] += close.sum(axis=0)
            before = groups.copy() if close.any() else groups
            named = _groups(close, groups[rows], groups[columns])
            groups[columns] = named[1]
            groups[rows] = np.minimum(named[0], groups[rows])
            moved = np.flatnonzero((before != groups) & (before != ids))
            if len(moved):
                renamed.append(np.unique(np.stack([before[moved], groups[moved]]), axis=1))
    linked = np.flatnonzero(links)
    old, new = np.unique(np.concatenate(renamed, axis=1), axis=1) if renamed else np.empty((2, 0), np.int64)
    return np.r_[ids[linked], old], np.r_[links[linked], np.zeros(len(old), np.int64)], np.r_[groups[linked], new]


def _write_links(source: DataFrame, size: int, cells: int, least: float, sample: int, block: int) -> str | None:
    """Compare the vectors of ``source``, all of length ``size``; the folder with their links and groups."""
    spark = source.sparkSession
    chosen = source.orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()
    own = unit_vectors(chosen["vector"].combine_chunks(), size)[1]
    if not len(own):
        return None
    centroids = _side_by_side(spherical_kmeans(own, cells))
    # Vectors with a cosine of ``least`` are this far apart at most, and so from a border between them.
    reach = math.sqrt(2 - 2 * least) + 1e-9

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Usable rows, a tile at a time, with their cosines to all centroids and their cells."""
        for batch in batches:
            for at in range(0, len(batch), TILE):
                part = batch.slice(at, TILE)
                rows, units = unit_vectors(part["vector"], size)
                near = units @ centroids.T
                yield part.take(pa.array(rows)), near, near.argmax(axis=1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(centroids), np.int64)
        for _, _, home in parts(batches):
            totals += np.bincount(home, minlength=len(totals))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["cell", "n"])

    # One row for each cell. Cells take their places one after another, and blocks are runs of places.
    counts = np.ones(len(centroids), np.int64)
    for r in source.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        counts[r["cell"]] = max(1, r["n"])
    ends = np.cumsum(counts)
    # Few vectors make smaller blocks, so that there are tasks enough to share the work.
    length = max(1, min(block, BLOCK_COMPONENTS // size, max(TILE, -(-int(ends[-1]) // 8))))
    blocks = np.arange((int(ends[-1]) - 1) // length + 1)
    holds = (((ends - counts) // length)[:, None] <= blocks) & (blocks <= ((ends - 1) // length)[:, None])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # From one matrix product, whose rounding must not make any border seem farther than it is.
        apart = np.sqrt(np.maximum(2 - 2 * (centroids @ centroids.T), 0) + 1e-12)
        for part, near, home in parts(batches):
            meets = near[np.arange(len(near)), home][:, None] - near <= reach * apart[home]
            row, other = np.nonzero(meets.astype(np.float32) @ holds.astype(np.float32))
            mixed = part["id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
            place = (ends - counts)[home] + (mixed % counts[home].astype(np.uint64)).astype(np.int64)
            first = np.r_[0, np.cumsum(np.bincount(row, minlength=len(near)))]
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["vector"], pa.array((place // length).astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(other, pa.int32()))],
                ["id", "vector", "own", "others"])

    def compare(table: pa.Table) -> pa.Table:
        ids, own = table["id"].to_numpy(), table["own"].to_numpy()
        units = unit_vectors(table["vector"].combine_chunks(), size)[1]
        first, second = table["a"][0].as_py(), table["b"][0].as_py()
        left = np.flatnonzero(own == first)
        right = left if first == second else np.flatnonzero(own == second)
        return pa.table(dict(zip(("id", "n", "group"), block_links(ids, units, left, right, least))))

    kind = source.schema["vector"].dataType.simpleString()
    found = source.mapInArrow(deal, f"id long, vector {kind}, own int, others array<int>") \
        .select("id", "vector", "own", F.explode("others").alias("other")) \
        .select("id", "vector", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")) \
        .groupBy("a", "b").applyInArrow(compare, LINKS)
    path = fresh_dir(spark, "links")
    found.write.parquet(path)
    return path


def near_duplicates(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding",
                    cell_size: int = 1000, max_cells: int = 1024, sample: int = 20_000, block: int = 1 << 16) -> DataFrame:
    """``id_col, n_links, component_id, kept`` of every vector."""
    spark = vectors.sparkSession
    # Single-precision vectors stay so until they are compared, which halves what is sent.
    kind = "array<float>" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "array<double>"
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("vector"))
    all_rows = source.select("id").distinct()
    given, size = source.where("id is not null and size(vector) > 0"), F.size("vector")
    lengths = given.groupBy(size.alias("size")).agg(F.count("*").alias("n")).where("n > 1").collect()
    paths = [_write_links(given.where(size == r["size"]), r["size"], max(1, min(max_cells, r["n"] // cell_size)),
                          least, sample, block) for r in lengths]
    paths = [path for path in paths if path]
    if not paths:
        return all_rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                               F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = spark.read.schema(LINKS).parquet(*paths)
    components = connected_components(found, "id", "group").withColumnRenamed("node", "id")
    component = F.coalesce("component", "id")
    return all_rows.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").join(components, "id", "left") \
        .select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
