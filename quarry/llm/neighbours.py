"""Approximate nearest neighbours by largest inner product.

Vectors are projected to a few dimensions with Gaussian (2-stable) weights and the
projections are kept in kd-trees.  A query visits leaves from the nearest outwards
and computes the exact inner product of what it finds there.  It stops when a
chi-square test says that a closer vector would by now have been met: the projected
squared distance of a pair, over its true one, follows that distribution.

Largest inner product becomes smallest distance by giving each vector one more
component that lifts it to the length of the longest.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import saved

#: Projected dimensions; an even number, for which the chi-square law has a closed form.
PROJECTED = 8
#: Chance that a neighbour at the current k-th distance has been met when a search stops.
CONFIDENCE = 0.97
LEAF = 64
VECTORS_PER_TREE = 16_384
QUERIES_PER_BLOCK = 1024


def chi_square_quantile(probability: float, freedom: int) -> float:
    """The value a chi-square variable of even freedom stays below with this probability."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))

    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


@dataclass
class ProjectedTree:
    """A kd-tree's leaves over projected vectors, with the vectors in leaf order."""

    vectors: np.ndarray
    ids: list[list[int]]
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray
    longest: float

    @classmethod
    def build(cls, vectors: np.ndarray, ids: list[list[int]], longest: float) -> ProjectedTree:
        """Halves the vectors along their widest projected dimension down to small leaves."""
        weights = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, PROJECTED))
        lift = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        points = np.column_stack([vectors, lift]) @ weights
        leaves, todo = [], [np.arange(len(vectors))]
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF:
                leaves.append(rows)
                continue
            own = points[rows]
            halves = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], len(rows) // 2)
            todo += [rows[halves[:len(rows) // 2]], rows[halves[len(rows) // 2:]]]
        order = np.concatenate(leaves)
        return cls(vectors[order], [ids[i] for i in order], np.cumsum([0, *map(len, leaves)]),
                   np.array([points[r].min(axis=0) for r in leaves]), np.array([points[r].max(axis=0) for r in leaves]),
                   weights, longest)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and inner products of about the k nearest vectors, ties at the end included."""
        scaled = query * (self.longest / math.sqrt(query @ query))
        point = scaled @ self.weights[:-1]
        away = (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(axis=1)
        order = np.argsort(away)
        enough = chi_square_limit()
        rows, scores, farthest = np.zeros(0, np.int64), np.zeros(0), math.inf
        at, step = 0, 4
        while at < len(order) and away[order[at]] <= enough * farthest:
            found = np.concatenate([np.arange(self.starts[i], self.starts[i + 1]) for i in order[at:at + step]])
            rows = np.concatenate([rows, found])
            scores = np.concatenate([scores, self.vectors[found] @ query])
            if len(rows) > k:
                kept = scores >= np.partition(scores, -k)[-k]
                rows, scores = rows[kept], scores[kept]
            if len(rows) >= k:
                farthest = max(0.0, 2 * self.longest * (self.longest - scores.min() / math.sqrt(query @ query)))
            at, step = at + step, min(2 * step, 32)
        return rows, scores


_LIMIT: list[float] = []


def chi_square_limit() -> float:
    """Projected over true squared distance beyond which a search stops."""
    if not _LIMIT:
        _LIMIT.append(chi_square_quantile(CONFIDENCE, PROJECTED))
    return _LIMIT[0]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(column), width))
    for row, v in zip(out, column.to_pylist()):
        row[:len(v)] = v
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): about the k largest inner products for each query.

    vectors(vec_id, embedding) are searched for each row of queries(query_id,
    embedding), leaving out the vector whose id is the query's.  Ties go to the
    smaller vec_id.  Vectors that are null, zero or hold null or non-finite
    components take no part; a shorter vector counts as ending in zeros.  Equal
    vectors are indexed once with their k + 1 smallest ids, which are all that a
    result can name, and equal queries are searched once.
    """
    as_double = F.col("embedding").cast("array<double>").alias("embedding")
    vectors = vectors.select(F.col("vec_id").cast("bigint"), as_double).where(usable(F.col("embedding")))
    queries = queries.select(F.col("query_id").cast("bigint"), as_double).where(usable(F.col("embedding")))
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = saved(vectors.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
                     .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    asked = saved(queries.groupBy("embedding").agg(F.min("query_id").alias("node")), "query-vectors")
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    size = distinct.agg(F.count("*"), F.sqrt(F.max(square)), F.max(F.size("embedding"))).first()
    wanted = asked.agg(F.count("*"), F.max(F.size("embedding"))).first()
    trees, blocks = (max(1, -(-n // most)) for n, most in ((size[0], VECTORS_PER_TREE), (wanted[0], QUERIES_PER_BLOCK)))
    longest, width = size[1] or 0.0, max(size[2] or 0, wanted[1] or 0)

    def build(table: pa.Table) -> pa.Table:
        tree = ProjectedTree.build(_matrix(table["embedding"], width), table["ids"].to_pylist(), longest)
        return pa.table({"tree": table["tree"][:1], "index": pa.array([pickle.dumps(tree)])})

    def gather(table: pa.Table) -> pa.Table:
        return pa.table({"block": table["block"][:1], "nodes": pa.array([table["node"].to_numpy().tobytes()]),
                         "points": pa.array([_matrix(table["embedding"], width).tobytes()])})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                index, nodes, points = (batch.column(c)[row].as_py() for c in ("index", "nodes", "points"))
                tree, found = pickle.loads(index), []
                for node, query in zip(np.frombuffer(nodes, np.int64).tolist(), np.frombuffer(points).reshape(-1, width)):
                    best = sorted((-s, i) for r, s in zip(*(x.tolist() for x in tree.search(query, k + 1)))
                                  for i in tree.ids[r])
                    found += [(node, i, -s) for s, i in best[:k + 1]]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["node", "vec_id", "score"])

    index = saved(distinct.withColumn("tree", F.pmod(F.xxhash64("embedding"), F.lit(trees)).cast("int"))
                  .groupBy("tree").applyInArrow(build, "tree int, index binary"), "vector-trees")
    packed = (asked.withColumn("block", F.pmod(F.xxhash64("embedding"), F.lit(blocks)).cast("int"))
              .groupBy("block").applyInArrow(gather, "block int, nodes binary, points binary"))
    pairs = packed.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))).join(index, "tree")
    found = pairs.select("index", "nodes", "points").mapInArrow(search, "node bigint, vec_id bigint, score double")
    best = Window.partitionBy("node").orderBy(F.desc("score"), "vec_id")
    lists = (found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
             .groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found")))
    own = F.filter("found", lambda x: x.vec_id != F.col("query_id"))
    return (queries.join(asked, "embedding").join(lists, "node")
            .select("query_id", F.posexplode(F.slice(own, 1, k)).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"))
