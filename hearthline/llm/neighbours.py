"""Nearest neighbours through learned partitions of the vector space.

On a bounded sample, the graph of nearest neighbours is cut into balanced parts, and a linear
classifier learns to tell a vector's part. It then places every vector in its most probable part.
A query visits several probable parts and ranks their vectors by exact cosine. How many parts it
visits is measured on the sample, for the recall asked for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.llm.tables import read_table, settle

#: Vectors and queries that one task compares at once.
BLOCK = 2048
_SHARES = 1_000_000


@dataclass(frozen=True)
class Partitioner:
    """A softmax classifier of unit vectors, and the number of parts to visit."""

    weights: np.ndarray
    bias: np.ndarray
    visits: int

    def ranked(self, vectors: np.ndarray, parts: int) -> np.ndarray:
        """The most probable parts of each vector, best first."""
        odds = unit(vectors) @ self.weights + self.bias
        return np.argsort(-odds, axis=1, kind="stable")[:, :parts]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaling first keeps very large and very small components apart from 0 and infinity."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def neighbour_graph(units: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other vectors of each, nearest first."""
    found = []
    for at in range(0, len(units), 512):
        near = units[at : at + 512] @ units.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -np.inf
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        found.append(np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1), 1))
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, parts: int, slack: float = 1.1, rounds: int = 12, seed: int = 1) -> np.ndarray:
    """Cut a neighbour graph into parts of nearly equal size with few edges between them.

    Parts grow breadth-first to their share. Then nodes move to the part that holds most of their
    neighbours, in both directions of an edge, while it has room.
    """
    n = len(graph)
    size = int(np.ceil(n / parts))
    back: list[list[int]] = [[] for _ in range(n)]
    for node, near in enumerate(graph.tolist()):
        for other in near:
            back[other].append(node)
    near_by = [np.array([*out, *into]) for out, into in zip(graph.tolist(), back)]
    random = np.random.default_rng(seed)
    part, filled = np.full(n, -1), 0
    queue: list[int] = []
    for start in random.permutation(n).tolist():
        queue.append(start)
        while queue:
            node = queue.pop(0)
            if part[node] < 0:
                part[node] = filled // size
                filled += 1
                if filled % size == 0:
                    queue.clear()
                else:
                    queue.extend(o for o in near_by[node].tolist() if part[o] < 0)
    load = np.bincount(part, minlength=parts)
    for _ in range(rounds):
        moved = 0
        for node in random.permutation(n).tolist():
            pull = np.bincount(part[near_by[node]], minlength=parts) * 1.0
            pull[load >= slack * size] = -1
            here, best = part[node], int(pull.argmax())
            if best != here and pull[best] > np.count_nonzero(part[near_by[node]] == here):
                load[here] -= 1
                load[best] += 1
                part[node] = best
                moved += 1
        if moved < n // 200:
            break
    return part


def learn_partitions(vectors: np.ndarray, k: int = 5, recall: float = 0.95, passes: int = 30, seed: int = 1) -> Partitioner:
    """Fit a partitioner on a sample; it has a part for about every 128 vectors of it, 64 at most."""
    units = unit(vectors)
    parts = int(np.clip(len(units) // 128, 1, 64))
    weights, bias = np.zeros((units.shape[1], parts)), np.zeros(parts)
    if parts == 1:
        return Partitioner(weights, bias, 1)
    graph = neighbour_graph(units, max(k, 10))
    target = balanced_parts(graph, parts, seed=seed)
    random = np.random.default_rng(seed)
    for turn in range(passes):
        for rows in np.array_split(random.permutation(len(units)), max(1, len(units) // 128)):
            odds = units[rows] @ weights + bias
            chance = np.exp(odds - odds.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(rows)), target[rows]] -= 1
            rate = 8 * (1 - turn / passes) / len(rows)
            weights -= rate * (units[rows].T @ chance)
            bias -= rate * chance.sum(axis=0)
    found = Partitioner(weights, bias, parts)
    order = found.ranked(vectors, parts)
    place = np.argsort(order, axis=1)  # of each part among a vector's probable ones
    needed = place[np.arange(len(units))[:, None], order[graph[:, :k], 0]]
    visits = int(np.quantile(needed, recall)) + 1
    return Partitioner(weights, bias, visits)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def compare(queries: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest of others for each query; columns id and vector.

    A matrix product picks candidates. Their cosines are then taken row by row, so that equal
    vectors tie exactly wherever they lie.
    """
    q, v = (np.stack(x["vector"].to_numpy()).astype(np.float64) for x in (queries, others))
    ids, own = others["id"].to_numpy(), queries["id"].to_numpy()
    near = unit(q) @ unit(v).T
    near[own[:, None] == ids[None, :]] = -np.inf
    least = np.partition(near, -k, axis=1)[:, -k] if len(v) > k else np.full(len(q), -2.0)
    i, j = np.nonzero((near >= least[:, None] - 1e-9) & np.isfinite(near))
    score = np.concatenate([np.empty(0), *(cosine(q[i[a : a + 65536]], v[j[a : a + 65536]]) for a in range(0, len(i), 65536))])
    order = np.lexsort((ids[j], -score, i))
    i, j, score = i[order], j[order], score[order]
    first = np.searchsorted(i, i)
    top = np.arange(len(i)) - first < k
    return pd.DataFrame({"query_id": own[i[top]], "vec_id": ids[j[top]], "score": score[top]})


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of corresponding rows in double precision."""
    plain = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
    return np.where(np.isfinite(plain), plain, (unit(a) * unit(b)).sum(axis=1))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, sample: int = 8192, recall: float = 0.95) -> DataFrame:
    """The k nearest vectors found for each query by cosine: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. A vector with the query's id is no candidate. Vectors
    without a direction, or of another dimension than most, take no part. Ties go to the smaller
    vec_id. The partitioner is fitted on about `sample` vectors; all vectors are placed and searched.
    """
    clean = [t.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
        for t in (vectors, queries)]
    sizes = clean[0].groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").head(1)
    schema = "query_id long, vec_id long, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimension, total = sizes[0]
    clean = [t.where(F.size("vector") == dimension) for t in clean]
    share = sample * _SHARES // total
    drawn = clean[0].where(F.pmod(F.xxhash64("id"), F.lit(_SHARES)) < share).limit(2 * sample).orderBy("id").collect()
    fitted = learn_partitions(np.array([r.vector for r in drawn] or [[1.0] * dimension]), k, recall)
    send = vectors.sparkSession.sparkContext.broadcast(fitted)

    def placed(table: DataFrame, visits: int) -> DataFrame:
        @F.pandas_udf("array<int>")
        def parts(vector: pd.Series) -> pd.Series:
            return pd.Series(list(send.value.ranked(np.stack(vector.to_numpy()), visits).astype(np.int32)))

        return settle(table.select("id", "vector", F.explode(parts("vector")).alias("part")))

    index, asked = placed(clean[0], 1), placed(clean[1], fitted.visits)
    # Large parts are compared in blocks: each block of vectors with each block of queries.
    blocks = [t.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
              for t, name in ((index, "v_blocks"), (asked, "q_blocks"))]
    grid = F.broadcast(blocks[0].join(blocks[1], "part"))  # a row for each part
    some = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    cell = ["part", "v", "q"]
    left = asked.join(grid, "part").select("id", "vector", "part", some("q_blocks").alias("q"), every("v_blocks").alias("v"))
    right = index.join(grid, "part").select("id", "vector", "part", some("v_blocks").alias("v"), every("q_blocks").alias("q"))

    def search(some_queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if some_queries.empty or others.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return compare(some_queries, others, k)

    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by id."""
    table = read_table(spark, data_dir, "embeddings")
    return nearest(table, table.where(F.col("vec_id") % 50 == 0))
