"""Near-duplicate vectors by tiled comparison in the order of principal components.

Vectors are turned so that their leading dimensions hold most of their length.
Two tiles of vectors are compared over those first. What the other dimensions
can still add to a cosine is at most the product of the lengths left in them, so
a pair stops as soon as that bound keeps it below the threshold. Tiles are cells
of the leading dimensions; cells too far apart are never compared.

Equal vectors are one node from the start, and a pair of tiles returns counts
and one link per node instead of all its pairs.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import components, saved
from eventide.tables import read_table

#: Vectors from which the axes and the cells are taken; every vector is then compared by them.
SAMPLE = 20_000
#: Vectors in a tile at most, on average, and tiles that even a small table gets, to keep all tasks busy.
TILE, LEAST_TILES, MOST_CELLS = 16_384, 8, 1_024
#: Dimensions compared first, and rows of a tile compared with another tile at once.
LEAD, ROWS_AT_ONCE, PAIRS_AT_ONCE = 16, 512, 200_000
#: What rounding may add to a bound.
SLACK = 1e-9


def unit_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``unit``: the vector at length one as little-endian doubles; null if it has no direction."""
    def unit(values: list | None) -> bytes | None:
        if not values or None in values:
            return None
        v = np.array(values, "<f8")
        top = np.abs(v).max()
        if not (np.isfinite(top) and top > 0):
            return None
        v = v / top + 0.0
        return np.trim_zeros(v / np.linalg.norm(v), "b").tobytes()

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(unit, batch.column(1).to_pylist()), pa.binary())], ["vec_id", "unit"])

    return vectors.select(F.col(vec_id).cast("long"), F.col(vector).cast("array<double>")).mapInArrow(run, "vec_id long, unit binary")


def matrix(units: list[bytes], width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    return np.frombuffer(b"".join(u.ljust(8 * width, b"\0") for u in units), "<f8").reshape(-1, width)


class Cells:
    """The axes of a sample of unit vectors, and cells of about equal weight along the leading ones."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
        turned = sample @ self.axes
        self.depth, dims = depth, min(LEAD, sample.shape[1])
        self.cuts = np.zeros(1 << depth)
        self.low, self.high = np.full((1 << depth, dims), -1.0), np.full((1 << depth, dims), 1.0)
        cell = np.ones(len(sample), np.int64)  # the root is 1; the halves of node c are 2c and 2c + 1
        bounds = {1: (self.low[0], self.high[0])}
        for level in range(depth):
            axis = level % dims
            for node in range(1 << level, 2 << level):
                own = turned[cell == node, axis]
                cut = self.cuts[node] = np.median(own) if len(own) else 0.0
                low, high = bounds.pop(node)
                bounds[2 * node] = low, np.where(np.arange(dims) == axis, cut, high)
                bounds[2 * node + 1] = np.where(np.arange(dims) == axis, cut, low), high
            cell = 2 * cell + (turned[:, axis] > self.cuts[cell])
        for node, (low, high) in bounds.items():
            self.low[node - (1 << depth)], self.high[node - (1 << depth)] = low, high

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        leading = vectors @ self.axes[:, :self.low.shape[1]]
        cell = np.ones(len(vectors), np.int64)
        for level in range(self.depth):
            cell = 2 * cell + (leading[:, level % self.low.shape[1]] > self.cuts[cell])
        return cell - (1 << self.depth)

    def around(self, cell: int, threshold: float) -> np.ndarray:
        """The cells that can hold a vector whose cosine with one in ``cell`` reaches the threshold."""
        gap = np.maximum(0, np.maximum(self.low - self.high[cell], self.low[cell] - self.high))
        return np.flatnonzero((gap ** 2).sum(axis=1) <= 2 - 2 * threshold + SLACK)


def close_pairs(units: np.ndarray, turned: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float):
    """Yields index arrays (i, j), i from ``left`` and j from ``right``, of the vectors whose cosine reaches the threshold."""
    steps = [*range(0, turned.shape[1], LEAD), turned.shape[1]]
    rest = np.sqrt(np.maximum(0, 1 - np.cumsum(turned ** 2, axis=1)))[:, [s - 1 for s in steps[1:]]]
    lead = np.hstack([turned[:, :steps[1]], rest[:, :1]])
    for k in range(0, len(left), ROWS_AT_ONCE):
        own = left[k:k + ROWS_AT_ONCE]
        open_pairs = lead[own] @ lead[right].T >= threshold - SLACK
        if open_pairs.mean() > 0.1:
            open_pairs &= units[own] @ units[right].T >= threshold - SLACK
        rows, columns = np.nonzero(open_pairs)
        for p in range(0, len(rows), PAIRS_AT_ONCE):
            i, j = own[rows[p:p + PAIRS_AT_ONCE]], right[columns[p:p + PAIRS_AT_ONCE]]
            cosine = np.einsum("ij,ij->i", turned[i, :steps[1]], turned[j, :steps[1]])
            for at, (a, b) in enumerate(pairwise(steps[1:]), 1):
                cosine += np.einsum("ij,ij->i", turned[i, a:b], turned[j, a:b])
                alive = cosine + rest[i, at] * rest[j, at] >= threshold - SLACK
                i, j, cosine = i[alive], j[alive], cosine[alive]
            found = np.einsum("ij,ij->i", units[i], units[j]) >= threshold
            yield i[found], j[found]


def merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The least member of each node's group, once the pairs (i, j) are linked as well."""
    while (root[i] != root[j]).any():
        a, b = root[i], root[j]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def link_vectors(vectors: DataFrame, threshold: float = 0.95, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, n_links (others with a cosine of ``threshold`` or more), component_id and kept.

    ``component_id`` is the least vec_id that links reach; ``kept`` marks the
    vector that has it. Vectors that are null, empty or zero, or that hold null,
    NaN or an infinity, link with nothing. Shorter vectors count as if they
    ended in zeros. Rows that repeat a vec_id are vectors of their own; a null
    vec_id is never the least, unless a group has no other. An empty table gives
    no rows, and other columns are left out.
    """
    spark = vectors.sparkSession
    rows = saved(unit_vectors(vectors, vec_id, vector), "units")
    nodes = saved(rows.where(F.col("unit").isNotNull()).groupBy("unit").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
                  .withColumn("node", F.monotonically_increasing_id()), "nodes")
    total, longest = nodes.agg(F.count("*"), F.max(F.length("unit"))).first()
    width = (longest or 8) // 8
    sample = [bytes(r.unit) for r in nodes.select("unit").orderBy(F.xxhash64("unit")).limit(SAMPLE).collect()]
    depth = int(np.ceil(np.log2(min(MOST_CELLS, max(LEAST_TILES, total / TILE)))))
    cells = spark.sparkContext.broadcast(Cells(matrix(sample or [b""], width), depth))
    layers = 1 + total // (TILE << depth)  # where there are more vectors than that many cells should hold
    n_tiles = layers << depth

    def deal(batches):
        near = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = cells.value.of(matrix(batch.column("unit").to_pylist(), width))
            tile = cell * layers + batch.column("node").to_numpy() % layers
            for c in np.unique(cell):
                if c not in near:
                    near[c] = (cells.value.around(c, threshold)[:, None] * layers + np.arange(layers)).ravel()
            for t in np.unique(tile):
                others = near[t // layers]
                pairs = np.minimum(t, others) * n_tiles + np.maximum(t, others)
                own = batch.filter(pa.array(tile == t))
                yield pa.RecordBatch.from_arrays(
                    [own.column("node"), own.column("copies"), own.column("unit"), pa.array(np.full(own.num_rows, t)),
                     pa.array([pairs] * own.num_rows, pa.list_(pa.int64()))], ["node", "copies", "unit", "tile", "pairs"])

    def compare(group: pa.Table) -> pa.Table:
        units = matrix(group.column("unit").to_pylist(), width)
        node, copies, tile = (group.column(c).to_numpy() for c in ("node", "copies", "tile"))
        first = tile == tile.min()
        left, right = np.flatnonzero(first), np.flatnonzero(~first)
        inside = group.column("pair")[0].as_py() == tile[0] * (n_tiles + 1)
        root, count = np.arange(len(node)), np.zeros(len(node))
        if inside or len(right):
            for i, j in close_pairs(units, units @ cells.value.axes, left, left if inside else right, threshold):
                if inside:
                    i, j = i[i < j], j[i < j]
                count += np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
                root = merge(root, i, j)
        linked = np.flatnonzero(count)
        return pa.table({"node": node[linked], "n_near": count[linked].astype(np.int64), "other": node[root[linked]]})

    dealt = nodes.select("node", "copies", "unit").mapInArrow(deal, "node long, copies long, unit binary, tile long, pairs array<long>")
    grouped = dealt.select("node", "copies", "unit", "tile", F.explode("pairs").alias("pair")).groupBy("pair")
    found = saved(grouped.applyInArrow(compare, "node long, n_near long, other long"), "found")

    roots = saved(components(found.select(F.col("node").alias("a"), F.col("other").alias("b"))), "roots")
    grouped_ids = nodes.select("node", "unit", "copies", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped_ids.groupBy("root").agg(F.min("first_id").alias("component_id"))
    near = found.groupBy("node").agg(F.sum("n_near").alias("n_near"))
    known = grouped_ids.join(near, "node", "left").join(least, "root").select(
        "unit", (F.col("copies") - 1 + F.coalesce("n_near", F.lit(0))).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "unit", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, component.isNull()).alias("kept"))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels: cosine of 0.95 or more."""
    return link_vectors(read_table(spark, base_dir, "embeddings"))
