"""Mine hard negatives: vectors of another label that score nearly as high as an anchor's best positives.

Each vector keeps the mean and the deviation of its segments. The inner product of two
segments lies between the product of their means minus and plus that of their deviations,
times the length, so these few numbers bound a score. Bounds over the whole vector rule out
most candidates; the rest are held against bounds over ever shorter segments, and only what
is left is scored exactly. Anchors and vectors meet in Spark in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.components import saved

#: Components are multiplied by this and rounded down, so that scores are exact whole numbers.
SCALE = 256
#: Segments of a vector at each level of refinement.
LEVELS = (1, 4, 16)
#: Vectors and anchors that meet in one task.
BLOCK_VECTORS, BLOCK_ANCHORS = 8192, 2048


class Bounds:
    """Bounds on the inner products of one anchor with many vectors, from summaries of their segments."""

    def __init__(self, vectors: np.ndarray):
        self.levels = []
        for segments in LEVELS:
            starts = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int)[:-1])
            length = np.diff(np.append(starts, vectors.shape[1]))
            mean = np.add.reduceat(vectors, starts, 1) / length
            square = np.add.reduceat((vectors - np.repeat(mean, length, 1)) ** 2, starts, 1)
            self.levels.append((np.sqrt(length) * mean, np.sqrt(square)))

    def of(self, level: int, places: np.ndarray, anchors: Bounds, anchor: int) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest score that the vectors at ``places`` can have with an anchor."""
        (mean, deviation), (own_mean, own_deviation) = self.levels[level], anchors.levels[level]
        centre = mean[places] @ own_mean[anchor]
        spread = deviation[places] @ own_deviation[anchor]
        slack = 0.5 + 1e-9 * (np.abs(mean[places]) @ np.abs(own_mean[anchor]) + spread)  # for rounding
        return centre - spread - slack, centre + spread + slack


def _best(values: np.ndarray, k: int) -> float:
    """The k-th largest value, or minus infinity if there are fewer."""
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def _inside(windows: list[tuple[int, int]], k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Which vectors, by their bounds, may be among the ``k`` highest scores of any window."""
    def may(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(low), bool)
        for least, most in windows:
            sure = (low >= least) & (high <= most)
            keep |= (low <= most) & (high >= max(least, _best(low[sure], k)))
        return keep
    return may


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def _met(vectors: DataFrame, anchors: DataFrame, search: Callable, schema: str) -> DataFrame:
    """Run ``search`` on every block of vectors with every block of anchors of the same length."""
    shards = vectors.count() // BLOCK_VECTORS + 1
    blocks = anchors.count() // BLOCK_ANCHORS + 1

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        df = df.toDF(*df.columns)  # both tables may come from one
        return df.select("*", F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    keys = ["length", "shard", "block"]
    left = dealt(vectors, "shard", shards, "block", blocks).groupBy(*keys)
    right = dealt(anchors, "block", blocks, "shard", shards).groupBy(*keys)

    def both(of_vectors: pa.Table, of_anchors: pa.Table) -> pa.Table:
        found = [pa.table([pa.array([], f) for f in arrow.types], schema=arrow)]
        if of_vectors.num_rows and of_anchors.num_rows:
            matrix, own = _matrix(of_vectors), _matrix(of_anchors)
            ids, labels = of_vectors["vec_id"].to_numpy(), of_vectors["label"].to_numpy()
            summaries, own_summaries = Bounds(matrix), Bounds(own)
            for i, anchor in enumerate(of_anchors.drop_columns(["vector"]).to_pylist()):
                def scored(places: np.ndarray, may: Callable) -> tuple[np.ndarray, np.ndarray]:
                    for level in range(len(LEVELS)):
                        places = places[may(*summaries.of(level, places, own_summaries, i))]
                    return ids[places], matrix[places] @ own[i]
                other = np.flatnonzero(ids != anchor["vec_id"])
                same = labels[other] == anchor["label"]
                found += [pa.table(rows, schema=arrow) for rows in search(anchor, other[same], other[~same], scored)]
        return pa.concat_tables(found)

    arrow = pa.schema([(name, pa.int64()) for name in schema.replace(" long", "").split(", ")])
    return left.cogroup(right).applyInArrow(both, schema)


def _highest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _ranked(df: DataFrame, score: str, vec_id: str, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), vec_id)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _usable(vector: str) -> Column:
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor's best positives, the highest-scoring vectors of other labels within a share of their score.

    Both tables have vec_id, embedding and a whole-number label. Scores are inner products of the components times
    :data:`SCALE`, rounded down. An anchor's positives are its ``positives`` highest-scoring other rows of the same
    label; for each of them the ``negatives`` highest of other labels are taken that score from ``least`` to
    ``most`` percent of it. Ties go to the smaller vec_id. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows without an id or label, and with vectors that are null, empty, or hold a null or non-finite component, take
    no part. Vectors of different lengths are never compared. Rows that repeat an id are vectors of their own, but
    no anchor is compared with its own id. Other columns are ignored.
    """
    vectors, anchors = (saved(t.where(_usable("embedding") & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
                              .select("vec_id", F.col("label").cast("long").alias("label"),
                                      F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double"))).alias("vector")))
                        for t in (vectors, anchors))

    def find_positives(anchor, same, other, scored):
        ids, scores = scored(same, _inside([(-np.inf, np.inf)], positives))
        best = _highest(scores, ids, positives)
        yield [np.full(len(best), anchor["vec_id"]), ids[best], scores[best]]

    found = _ranked(_met(vectors, anchors, find_positives, "anchor_id long, positive_id long, positive_score long"),
                    "positive_score", "positive_id", positives, "anchor_id")
    best = saved(found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))

    def find_negatives(anchor, same, other, scored):
        windows = [(-(-least * p["positive_score"] // 100), most * p["positive_score"] // 100) for p in anchor["positives"]]
        ids, scores = scored(other, _inside(windows, negatives))
        for (low, high), positive in zip(windows, anchor["positives"]):
            within = np.flatnonzero((scores >= low) & (scores <= high))
            chosen = within[_highest(scores[within], ids[within], negatives)]
            yield [np.full(len(chosen), anchor["vec_id"]), np.full(len(chosen), positive["positive_id"]), ids[chosen],
                   np.full(len(chosen), positive["positive_score"]), scores[chosen]]

    mined = _met(vectors, anchors.join(best, "vec_id"), find_negatives,
                 "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _ranked(mined, "negative_score", "negative_id", negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
