"""Nearest vectors by a forest of hash prefixes.

Vectors are dealt into shards and queries into blocks, both of bounded size, and Spark
brings every shard together with every block. In a shard each tree is a sorted array of
32-bit hashes, one bit for each random hyperplane. A query descends in all trees to its
longest matching prefix and then ascends in all of them together, one bit at a time, until
the prefixes cover enough vectors; those are scored exactly. The larger a shard, the smaller
the share of it that a query needs to score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TREES = 64
HASH_BITS = 32
#: Vectors in a shard, and queries in a block.
SHARD_ROWS, BLOCK_ROWS = 32_768, 2_000
#: Vectors hashed side by side.
HASHED_AT_ONCE = 4096


def enough_matches(vectors: int, k: int) -> float:
    """Prefix matches per tree, on average, at which the ascent ends in a shard of so many vectors.

    Chosen so that at least 0.95 of the true neighbours are found among random directions,
    which are the hardest to tell apart by their prefixes.
    """
    return max(2 * k, vectors ** 0.83 / 20)


class PrefixForest:
    """The trees over one shard's vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        length = np.linalg.norm(vectors, axis=1)
        # one more dimension makes all vectors equally long, so nearest by angle is largest by inner product
        rest = np.sqrt(np.maximum(length.max() ** 2 - length ** 2, 0))
        self.planes = np.random.Generator(np.random.PCG64(5)).standard_normal((vectors.shape[1] + 1, TREES * HASH_BITS))
        alike = np.c_[vectors, rest]
        hashes = np.concatenate([self._hashes(alike[i:i + HASHED_AT_ONCE]) for i in range(0, len(alike), HASHED_AT_ONCE)])
        self.order = np.argsort(hashes, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(hashes.T, self.order, 1)

    def _hashes(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors @ self.planes > 0).reshape(len(vectors), TREES, HASH_BITS)
        return np.packbits(bits, axis=2).view(">u4")[:, :, 0].astype(np.int64)

    def candidates(self, queries: np.ndarray, k: int) -> Iterator[np.ndarray]:
        """For each query the places of the vectors that its prefixes reach."""
        hashes = self._hashes(np.c_[queries, np.zeros(len(queries))])
        low, high = np.zeros((2, len(queries), TREES), np.int64)
        waiting, enough = np.arange(len(queries)), TREES * enough_matches(len(self.vectors), k)
        for free in range(HASH_BITS + 1):
            base = hashes[waiting] >> free << free
            for tree in range(TREES):
                low[waiting, tree] = np.searchsorted(self.sorted[tree], base[:, tree])
                high[waiting, tree] = np.searchsorted(self.sorted[tree], base[:, tree] + (1 << free))
            waiting = waiting[(high - low)[waiting].sum(1) < enough]
            if not len(waiting):
                break
        for a, b in zip(low, high):
            reached = np.zeros(len(self.vectors), bool)
            for tree in range(TREES):
                reached[self.order[tree, a[tree]:b[tree]]] = True
            yield np.flatnonzero(reached)


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have vec_id and embedding. Returns query_id, rank from 1, vec_id and
    score; ties go to the smaller vec_id, and a query isn't its own neighbour. Vectors
    that are null, zero, or hold a null or non-finite component take no part, nor do
    rows without an id. A query meets only vectors as long as itself.
    """
    vectors, queries = (t.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
                        .where(_usable("embedding") & F.col("vec_id").isNotNull()) for t in (vectors, queries))
    shards, blocks = vectors.count() // SHARD_ROWS + 1, queries.count() // BLOCK_ROWS + 1
    vectors = _dealt(vectors, shards, "shard").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = _dealt(queries, blocks, "block").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(shard) and len(block):
            ids, matrix, wanted = shard["vec_id"].to_numpy(), _matrix(shard["embedding"]), _matrix(block["embedding"])
            for query, vector, places in zip(block["vec_id"].to_numpy(), wanted, PrefixForest(matrix).candidates(wanted, k)):
                places = places[ids[places] != query]
                score = (matrix[places] * vector).sum(1)  # adds in one order, so that equal vectors score the same
                best = np.lexsort((ids[places], -score))[:k]
                found.append((np.full(len(best), query), ids[places[best]], score[best]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    keys = ["size", "shard", "block"]
    nearest = vectors.groupBy(keys).cogroup(queries.groupBy(keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return nearest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _dealt(vectors: DataFrame, parts: int, name: str) -> DataFrame:
    """Deal rows evenly, also equal ones, over numbered parts; vectors of different length are told apart by ``size``."""
    return vectors.repartition(parts).withColumns({name: F.spark_partition_id(), "size": F.size("embedding")})


def _matrix(rows: pa.ChunkedArray) -> np.ndarray:
    values = rows.combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)
