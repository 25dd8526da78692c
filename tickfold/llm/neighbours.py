"""Nearest neighbours by inner product through low-dimensional projections.

Vectors are projected to ``PROJECTED`` dimensions with a fixed Gaussian
matrix.  For such 2-stable projections the squared projected distance over
the squared true one follows a chi-square distribution.  A kd-tree orders
the projected points; they are taken nearest first and checked against the full
vectors until the chance that a nearer neighbour lies further out is small.

The top of the tree cuts the table into cells, one group of a Spark shuffle
each.  Queries search their own cell first, then the cells that the same
test can't rule out.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfold.llm.frames import quoted, stored

PROJECTED = 8
#: Certainty at which the search for a query stops.
CERTAINTY = 0.98
CELL_ROWS, MOST_CELLS = 8192, 4096
LEAF_ROWS = 128


def chi_square(x: np.ndarray | float) -> np.ndarray | float:
    """The chi-square distribution function for ``PROJECTED`` (even) degrees."""
    half = np.asarray(x, dtype=np.float64) / 2
    return 1 - np.exp(-half) * sum(half ** i / math.factorial(i) for i in range(PROJECTED // 2))


@dataclass(frozen=True)
class KdTree:
    """A complete tree of median cuts, each along the widest axis of its node."""

    axes: np.ndarray
    cuts: np.ndarray
    depth: int

    @classmethod
    def fit(cls, points: np.ndarray, leaves: int) -> KdTree:
        depth = max(0, (leaves - 1).bit_length())
        axes, cuts = np.zeros(1 << depth, dtype=np.int64), np.zeros(1 << depth)
        rows = {1: points}
        for node in range(1, 1 << depth):
            here = rows.pop(node)
            if len(here):
                axes[node] = np.argmax(np.ptp(here, axis=0))
                cuts[node] = np.median(here[:, axes[node]])
            right = here[:, axes[node]] > cuts[node]
            rows[2 * node], rows[2 * node + 1] = here[~right], here[right]
        return cls(axes, cuts, depth)

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axes[node]] > self.cuts[node])
        return node - (1 << self.depth)


def box_distance(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from ``point`` to each box."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=-1)


@dataclass(frozen=True)
class Projection:
    """Vectors as points where the nearest has the largest inner product.

    A vector gets one more coordinate that brings its length to ``longest``;
    a query is scaled to that length and gets 0.
    """

    matrix: np.ndarray
    longest: float

    @classmethod
    def of(cls, dimensions: int, longest: float) -> Projection:
        return cls(np.random.Generator(np.random.PCG64(11)).normal(size=(dimensions + 1, PROJECTED)), longest)

    def vectors(self, v: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest ** 2 - (v ** 2).sum(axis=1), 0))
        return v @ self.matrix[:-1] + rest[:, None] * self.matrix[-1]

    def queries(self, q: np.ndarray) -> np.ndarray:
        return (q * (self.longest / np.linalg.norm(q, axis=1))[:, None]) @ self.matrix[:-1]


def search_cell(queries: pd.DataFrame, vectors: pd.DataFrame, projection: Projection, k: int) -> pd.DataFrame:
    """The ``k`` best of one cell for each query (query, q, least: its k-th best
    score so far, or minus infinity)."""
    if not len(queries) or not len(vectors):
        return pd.DataFrame({"query": [], "found": [], "least": []}, dtype=object)
    v = np.stack(vectors["v"].to_numpy()).astype(np.float64)
    points, keys = projection.vectors(v), vectors["node"].to_numpy()
    leaf = KdTree.fit(points, -(-len(points) // LEAF_ROWS)).leaf(points)
    order = np.argsort(leaf, kind="stable")
    v, points, keys, leaf = v[order], points[order], keys[order], leaf[order]
    starts = np.flatnonzero(np.diff(leaf, prepend=-1))
    low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
    ends = np.append(starts[1:], len(v))
    q = np.stack(queries["q"].to_numpy()).astype(np.float64)
    lengths, projected = np.linalg.norm(q, axis=1), projection.queries(q)
    results = []
    for i, least in enumerate(queries["least"]):
        away = box_distance(projected[i], low, high)
        near = np.argsort(away)
        scores, at, done, step = np.empty(0), np.empty(0, dtype=np.int64), 0, 1
        while done < len(near):
            rows = np.concatenate([np.arange(starts[j], ends[j]) for j in near[done:done + step]])
            scores, at = np.append(scores, v[rows] @ q[i]), np.append(at, rows)
            if len(scores) > k:
                best = np.argpartition(-scores, k - 1)[:k]
                scores, at = scores[best], at[best]
            done, step = done + step, 2 * step
            if len(scores) == k:
                least = max(least, scores.min())
            if done < len(near) and beyond_reach(away[near[done]], least, lengths[i], projection.longest):
                break
        results.append([{"node": int(keys[j]), "score": float(s)} for s, j in zip(scores, at)])
    return pd.DataFrame({"query": queries["query"].to_numpy(), "found": results, "least": [
        max(a, min((x["score"] for x in r), default=-np.inf)) if len(r) == k else a for a, r in zip(queries["least"], results)]})


def beyond_reach(away: np.ndarray | float, least: float, length: float, longest: float) -> np.ndarray | bool:
    """Whether points projected at least ``away`` (squared) from a query are
    unlikely to beat its k-th best score ``least``."""
    if least == -np.inf:
        return np.zeros(np.shape(away), dtype=bool)
    distance = max(2 * longest * (longest - least / length), 1e-12 * longest ** 2)
    return chi_square(away / distance) >= CERTAINTY


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, *, id_column: str = "vec_id", vector_column: str = "embedding",
                       sample: int = 50_000) -> DataFrame:
    """For each of ``queries`` (rows of ``vectors``) its ``k`` nearest other rows:
    query_id, rank (from 1), vec_id, score, nearest first, ties to the smaller id.

    The score is the inner product in double precision.  Rows without an id and vectors that are
    null, zero, of another length than most, or hold a null or non-finite component take no part.
    Equal vectors are searched for and found as one, of which only the ``k + 1``
    smallest ids can matter.  The tree's top is fitted on at most ``sample`` vectors; every row
    is indexed.
    """
    v = F.col("v")
    usable = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    take = lambda df: df.select(quoted(id_column).cast("long").alias("id"), quoted(vector_column).cast("array<double>").alias("v")).where(F.col("id").isNotNull() & usable)
    rows = take(vectors)
    lengths = rows.groupBy(F.size(v).alias("n")).agg(F.count("*").alias("rows"), F.max(F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x)).alias("longest"))
    usual = lengths.orderBy(F.desc("rows"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    projection = Projection.of(usual["n"], math.sqrt(usual["longest"]))
    rows = rows.where(F.size(v) == usual["n"]).withColumn("node", F.xxhash64(v))

    smallest = Window.partitionBy("node").orderBy("id")
    groups = stored(rows.dropDuplicates(["node", "id"]).withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1)
                    .groupBy("node").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.any_value("v").alias("v")))
    n = groups.count()
    cells = min(MOST_CELLS, max(1, -(-n // CELL_ROWS)))
    some = groups.orderBy("node").limit(sample).select("v").toPandas()["v"]
    tree = KdTree.fit(projection.vectors(np.stack(some.to_numpy())), cells)

    def with_cell(batches):
        for b in batches:
            points = projection.vectors(np.stack(b["v"].to_numpy())) if len(b) else np.empty((0, PROJECTED))
            yield b.assign(cell=tree.leaf(points), p=list(points))

    placed = stored(groups.select("node", "v").mapInPandas(with_cell, "node long, v array<double>, cell int, p array<double>"))
    edges = placed.groupBy("cell").agg(F.array(*[F.min(F.col("p")[i]) for i in range(PROJECTED)]), F.array(*[F.max(F.col("p")[i]) for i in range(PROJECTED)])).collect()
    number, low, high = np.array([e[0] for e in edges]), np.array([e[1] for e in edges]), np.array([e[2] for e in edges])

    asked = stored(take(queries).where(F.size(v) == usual["n"]).select("id", F.xxhash64(v).alias("query")).distinct())
    home = placed.join(asked.select("query").distinct(), F.col("node") == F.col("query")).select("query", F.col("v").alias("q"), "cell", F.lit(float("-inf")).alias("least"))

    def search(which: DataFrame) -> DataFrame:
        return which.groupBy("cell").cogroup(placed.select(F.col("cell").alias("in_cell"), "node", "v").groupBy("in_cell")).applyInPandas(
            lambda a, b: search_cell(a, b, projection, k + 1), "query long, found array<struct<node: long, score: double>>, least double")

    first = stored(search(home))

    def other_cells(batches):
        for b in batches:
            q = np.stack(b["q"].to_numpy()) if len(b) else np.empty((0, usual["n"]))
            points, lengths = projection.queries(q) if len(b) else q, np.linalg.norm(q, axis=1)
            yield b.assign(cell=[number[~beyond_reach(box_distance(p, low, high), least, size, projection.longest) & (number != own)].tolist()
                                 for p, least, size, own in zip(points, b["least"], lengths, b["cell"])])

    rest = (home.drop("least").join(first.select("query", "least"), "query").mapInPandas(other_cells, "query long, q array<double>, cell array<int>, least double")
            .withColumn("cell", F.explode("cell")))
    found = first.unionAll(search(rest)).select("query", F.inline("found")).join(groups.select("node", "ids"), "node")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = (found.select("query", "score", F.explode("ids").alias("vec_id")).withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
              .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found")))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("id")), 1, k)
    return (asked.join(ranked, "query").select(F.col("id").alias("query_id"), F.posexplode(others).alias("rank", "x"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", "x.score"))
