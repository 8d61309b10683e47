"""Count-Min Sketch (Cormode and Muthukrishnan, 2005) as a table.

The sketch is a table of cells ``(row, bucket, cnt)`` with ``depth`` rows and
``width`` buckets: width = ceil(e / epsilon) and depth = ceil(ln(1 / delta)).
Each key adds 1 to one bucket per row, chosen by an independent hash per row.
Building the sketch is a partial aggregation on ``(row, bucket)``, so its
shuffle carries at most depth x width cells per task whatever the number or
skew of the keys, and sketches of disjoint inputs merge by adding cells.
A key's estimate is the minimum over rows of its cells; it never
underestimates and exceeds the true count by at most epsilon x N for at
least a fraction 1 - delta of keys.

Buckets come from the first 8 hexadecimal digits of ``md5("<row>:<key>")``
modulo the width, so any engine with md5 can rebuild the same sketch.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most cells broadcast to every task; they are three numbers each.
BROADCAST_MAX_ROWS = 1_000_000


def dimensions(epsilon: float, delta: float) -> tuple[int, int]:
    """(depth, width) of a sketch with error ``epsilon`` and failure rate ``delta``."""
    return math.ceil(math.log(1.0 / delta)), math.ceil(math.e / epsilon)


def bucket_of(row: Column, key: Column, width: int) -> Column:
    """Bucket of ``key`` in sketch row ``row``."""
    digest = F.md5(F.concat(row.cast("string"), F.lit(":"), key))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(width)).cast("int")


def cell_hits(keys: DataFrame, key: str, depth: int, width: int) -> DataFrame:
    """One row ``(row, bucket)`` per key occurrence and sketch row."""
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    return (keys.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), rows)
            .select("row", bucket_of(F.col("row"), F.col("_key"), width).alias("bucket")))


def build_sketch(keys: DataFrame, key: str, epsilon: float, delta: float,
                 weight: str | None = None) -> DataFrame:
    """The sketch table ``(row, bucket, cnt)`` of column ``key`` of ``keys``.

    With ``weight`` each row adds that many occurrences of its key; since the
    sketch is linear, a sketch of pre-counted keys equals the sketch of the
    rows they were counted from.
    """
    depth, width = dimensions(epsilon, delta)
    if weight is None:
        return cell_hits(keys, key, depth, width).groupBy("row", "bucket").agg(
            F.count(F.lit(1)).alias("cnt"))
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    weighted = (keys.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), weight, rows)
                .select("row", bucket_of(F.col("row"), F.col("_key"), width).alias("bucket"), weight))
    return weighted.groupBy("row", "bucket").agg(F.sum(weight).cast("long").alias("cnt"))


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Cell-by-cell sum of sketches with the same dimensions."""
    out = sketches[0]
    for s in sketches[1:]:
        out = out.unionByName(s)
    return out.groupBy("row", "bucket").agg(F.sum("cnt").alias("cnt"))


def estimate(sketch: DataFrame, keys: DataFrame, key: str, epsilon: float, delta: float,
             name: str = "est_count") -> DataFrame:
    """Estimated count of every distinct ``key`` in ``keys`` from ``sketch``.

    The sketch holds at most depth x width rows, a bound set by the
    parameters alone, so it is broadcast whenever that bound is within the
    broadcast limit. An absent cell counts as 0.
    """
    depth, width = dimensions(epsilon, delta)
    distinct = keys.where(F.col(key).isNotNull()).select(key).distinct()
    probes = distinct.select(key, F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    probes = probes.withColumn("bucket", bucket_of(F.col("row"), F.col(key), width))
    side = F.broadcast(sketch) if depth * width <= BROADCAST_MAX_ROWS else sketch
    looked = probes.join(side, ["row", "bucket"], "left")
    return looked.groupBy(key).agg(F.min(F.coalesce(F.col("cnt"), F.lit(0))).cast("long").alias(name))
