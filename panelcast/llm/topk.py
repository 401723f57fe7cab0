"""Exact top-k search by inner product in M-trees.

A vector x of norm at most m becomes the point (x, sqrt(m² - |x|²)) and a query q the
point (q, 0): the nearest points are then those with the largest inner products. Each
block of vectors is an M-tree of pages. A node stores its centre, a covering radius and
its distance to its parent's centre; a leaf stores its vectors' distances to its centre. A
search takes nodes best first and uses the stored distances with the triangle inequality
to skip nodes and vectors before it computes anything on them.

Blocks of queries meet blocks of vectors, so neither side has to fit into one task.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.sources.staging import parquet_stage, stage_dir

TREE = 20_000   # vectors of a tree at most
QUERIES = 500   # queries of a block at most
PAGE = 128      # vectors of a leaf, and children of a node, at most
SLACK = 1e-6    # for rounding in distances, relative to the tree's scale
EXACT = 2.0 ** 53  # whole numbers below this are exact in double precision


class Node(NamedTuple):
    centre: np.ndarray
    radius: float
    to_parent: float
    rows: np.ndarray | None      # of a leaf: its vectors' places, nearest to the centre first
    distances: np.ndarray | None  # and their distances to the centre
    children: list[Node]


class Tree(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    norm: float
    root: Node


def _grow(points: np.ndarray, rows: np.ndarray, parent: np.ndarray | None, draw: np.random.Generator) -> Node:
    own = points[rows]
    centre = own.mean(0)
    to_parent = 0.0 if parent is None else float(np.linalg.norm(centre - parent))
    distances = np.linalg.norm(own - centre, axis=1)
    if len(rows) > PAGE and distances.max() > 0:
        count = min(PAGE, -(-2 * len(rows) // PAGE))
        routes = own[draw.choice(len(rows), count, replace=False)]
        near = ((routes ** 2).sum(1) - 2 * own @ routes.T).argmin(1)
        parts = [rows[near == i] for i in range(count)]
        parts = [p for p in parts if len(p)]
        if len(parts) > 1:
            return Node(centre, float(distances.max()), to_parent, None, None, [_grow(points, p, centre, draw) for p in parts])
    order = distances.argsort(kind="stable")
    return Node(centre, float(distances.max()), to_parent, rows[order], distances[order], [])


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> Tree:
    """An M-tree over the rows of ``vectors``."""
    squares = (vectors ** 2).sum(1)
    points = np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))])
    return Tree(ids, vectors, float(np.sqrt(squares.max())), _grow(points, np.arange(len(ids)), None, np.random.default_rng(7)))


def search(tree: Tree, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k best (score, id) of the tree for a query, ties to the smaller id, without the query's own row."""
    square = float((query ** 2).sum())
    point = np.append(query, 0.0)
    slack = SLACK * (1 + tree.norm + square ** 0.5)
    exact = tree.norm * square ** 0.5 < EXACT
    whole = query.astype(np.int64)
    best: list[tuple[int, int]] = []  # a heap of (score, -id), the worst first
    reach = np.inf  # distance of the k-th best point so far
    to_root = float(np.linalg.norm(point - tree.root.centre))
    waiting = [(max(0.0, to_root - tree.root.radius), 0, to_root, tree.root)]
    pushed = 0
    while waiting:
        nearest, _, to_centre, node = heapq.heappop(waiting)
        if nearest > reach + slack:
            break
        if node.rows is not None:
            # Only vectors whose stored distance lets them lie within reach of the query.
            lo, hi = np.searchsorted(node.distances, (to_centre - reach - slack, to_centre + reach + slack))
            rows = node.rows[lo:hi]
            scores = (tree.vectors[rows] @ query if exact else tree.vectors[rows].astype(np.int64) @ whole).astype(np.int64)
            worst = best[0][0] if len(best) == k else np.iinfo(np.int64).min
            for at in np.flatnonzero(scores >= worst).tolist():
                found = (int(scores[at]), -int(tree.ids[rows[at]]))
                if -found[1] == query_id:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
            if len(best) == k:
                reach = max(0.0, square + tree.norm ** 2 - 2 * best[0][0]) ** 0.5
            continue
        for child in node.children:
            if abs(to_centre - child.to_parent) - child.radius > reach + slack:
                continue  # out of reach by the parent's distances alone
            distance = float(np.linalg.norm(point - child.centre))
            if (bound := max(0.0, distance - child.radius)) <= reach + slack:
                pushed += 1
                heapq.heappush(waiting, (bound, pushed, distance, child))
    return [(score, -i) for score, i in best]


def _blocks(vectors: DataFrame, size: int, pack) -> DataFrame:
    """Blocks of at most ``size`` vectors of equal length, each packed into one binary value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            values = batch.column(1)
            lengths = np.diff(values.offsets.to_numpy())
            flat = values.flatten().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == length)
                starts = values.offsets.to_numpy()[own] - values.offsets[0].as_py()
                rows = flat[starts[:, None] + np.arange(length)].reshape(len(own), length)
                held.setdefault(length, []).append((batch.column(0).to_numpy()[own], rows))
                while sum(len(i) for i, _ in held[length]) >= size:
                    ids, rows = (np.concatenate(x) for x in zip(*held.pop(length)))
                    yield block(ids[:size], rows[:size])
                    held[length] = [(ids[size:], rows[size:])]
        for parts in held.values():
            ids, rows = (np.concatenate(x) for x in zip(*parts))
            if len(ids):
                yield block(ids, rows)

    def block(ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([rows.shape[1]], pa.int32()), pa.array([pickle.dumps(pack(ids, rows), 5)])],
                                          names=["dims", "block"])

    return vectors.mapInArrow(run, "dims int, block binary")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of ``vectors(vec_id, embedding)`` with the highest inner products for each query.

    Both tables hold whole numbers in arrays of doubles. Ties go to the smaller vec_id; a
    query's own vec_id is no candidate. Vectors that are null or hold null or non-finite
    components take no part, nor do vectors of another length than the query's. Columns:
    query_id, rank (from 1), vec_id and score; fewer than k rows where there are fewer
    candidates. Rows of ``vectors`` that repeat a vec_id count as often as they occur; equal
    rows of ``queries`` are one query.
    """
    spark = vectors.sparkSession
    usable = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
    sound = [df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(usable)
             for df in (vectors, queries)]
    trees = parquet_stage(_blocks(sound[0], TREE, build_tree), stage_dir(spark, "vector-trees"))
    blocks = parquet_stage(_blocks(sound[1].distinct(), QUERIES, lambda ids, rows: (ids, rows)), stage_dir(spark, "query-blocks"))
    # Blocks meet blocks: a task gets a tree and a block of queries at a time.
    met = trees.crossJoin(blocks.select(F.col("dims").alias("query_dims"), F.col("block").alias("queries")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, block, query_dims, asked in zip(*batch.columns):
                if dims != query_dims:
                    continue
                tree, found = Tree(*pickle.loads(block.as_py())), []
                for query_id, query in zip(*pickle.loads(asked.as_py())):
                    found += [(int(query_id), i, score) for score, i in search(tree, int(query_id), query, k)]
                columns = list(zip(*found)) or [()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.mapInArrow(run, "query_id long, vec_id long, score long") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every 50th vector of ``embeddings``, in steps of 1/256, its 5 best matches among all others."""
    table = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    finite = lambda x: F.when(F.abs(x) < float("inf"), x.cast("double"))  # also false for NaN, which sorts above infinity
    steps = table.select("vec_id", F.transform(
        "embedding", lambda x: F.floor(finite(x) * 256).cast("double")).alias("embedding"))
    return top_k(steps, steps.where(F.col("vec_id") % 50 == 0))
