"""Sorts, limits and positions.

* :func:`top_n` keeps the first ``n`` rows of an order. Its plan is a
  ``TakeOrderedAndProject``: each task keeps its own best ``n`` and only
  those are merged, so nothing larger than ``n`` per task moves.
* :func:`with_positions` numbers every row of a total order 1, 2, 3, ...
  without a single-partition window: rows are range-partitioned on the sort
  key, each partition is sorted locally, and each row's position is its
  index in its partition plus the sizes of the earlier partitions (a table
  of one row per partition).
* :func:`class_bounds` finds where equal-sized classes of a column begin, from
  counts of its distinct values in range partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.joins import materialize


def top_n(df: DataFrame, n: int, order: Sequence[Column], position: str = "position") -> DataFrame:
    """The first ``n`` rows by ``order`` (fewer if there are fewer), numbered 1..n.

    ``order`` should be a total order (end it with a unique key) so that the
    result is deterministic.
    """
    head = df.orderBy(*order).limit(n)
    # The window runs over at most n rows.
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_positions(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Every row of ``df`` with its 1-based place in ``order`` (a total order).

    The range partitioner samples the sort key, so partitions are balanced even
    when a leading key is hot (the order is total, so every key tuple is
    distinct). The sorted rows are written once, so the partition sizes and the
    rows they number come from the same run.
    """
    ranged = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_row", F.monotonically_increasing_id()))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"),
                                        F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so this window and the broadcast stay small.
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    numbered = ranged.join(F.broadcast(sizes), "_part")
    place = (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias(position)
    return numbered.select(place, *df.columns)


def class_bounds(df: DataFrame, value: str, classes: int) -> DataFrame:
    """Where each of ``classes`` equal parts of the rows begins, by ``value``.

    A row belongs to class ``floor(classes * L / N)``, where L of the N rows have a strictly
    lower value. The result is one row with ``bounds``: the classes that occur, each with its
    lowest value. Distinct values are counted inside each task first, so a frequent
    value is one row a task, and the counts are ranked in range partitions.
    """
    counted = df.groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    ranged = materialize(counted.repartitionByRange("_v").withColumn("_part", F.spark_partition_id()))
    # One row per partition, so these windows and the broadcast stay small.
    sizes = ranged.groupBy("_part").agg(F.sum("_c").alias("_size"))
    sizes = (sizes.withColumn("_n", F.sum("_size").over(Window.partitionBy()))
             .withColumn("_before", F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")))
    lower = F.col("_before") + F.sum("_c").over(Window.partitionBy("_part").orderBy("_v")) - F.col("_c")
    ranked = ranged.join(F.broadcast(sizes), "_part").withColumn("_class", F.floor(classes * lower / F.col("_n")))
    lowest = ranked.groupBy("_class").agg(F.min("_v").alias("low"))
    return lowest.agg(F.collect_list(F.struct(F.col("_class").cast("int").alias("class"), "low")).alias("bounds"))


def class_of(df: DataFrame, value: str, bounds: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the class of ``value`` by :func:`class_bounds`, counted from 1."""
    one = bounds.select("bounds", F.lit(0).alias("_one"))
    begun = F.filter("bounds", lambda b: b["low"] <= F.col(value))
    found = F.array_max(F.transform(begun, lambda b: b["class"])) + 1
    return (df.withColumn("_one", F.lit(0)).join(F.broadcast(one), "_one")
            .withColumn(name, found).drop("_one", "bounds"))
