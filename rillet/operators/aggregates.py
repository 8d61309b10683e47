"""Aggregates: counts, means, exact and approximate medians, typed sums.

Every aggregate here is a partial-then-final aggregation, so a hot key is
combined inside each task before the shuffle and no group is ever held whole
in one task. That includes the exact median, which ranks counts of distinct
values in range partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.joins import materialize

#: Tasks in which the sketches of one group are merged first.
MERGERS = 64


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Exact number of rows per distinct key (null keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_of(df: DataFrame, value: str, *, count_name: str = "n_rows",
            mean_name: str = "avg_amount") -> DataFrame:
    """One row: the row count and sum / count of ``value`` (null when empty)."""
    return df.agg(F.count(F.lit(1)).alias(count_name),
                  (F.sum(value) / F.count(F.lit(1))).alias(mean_name))


def exact_medians(df: DataFrame, value: str, group_cols: Sequence[str] = (),
                  count_name: str = "n_values", median_name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of
    the two middle values for an even count. Nulls and NaN are left out.

    Returns one row per group with at least one value: the group columns,
    ``count_name`` and ``median_name``; without groups, always one row (a
    null median when there is no value). A null group is a group like others.

    Each distinct value is counted (a partial aggregation, so hot values cost
    one row per task) and the counts are range-partitioned in order of group and
    value. The partitions' sums tell which partition holds a group's middle, and
    only there are values ranked, so no task ever sorts a whole group.
    """
    names = [f"_g{i}" for i in range(len(group_cols))]
    v = F.col(value)
    counted = (df.where(v.isNotNull() & ~F.isnan(v))
               .groupBy(F.struct(F.lit(0), *[F.col(c).alias(n) for c, n in zip(group_cols, names)]).alias("_g"),
                        v.alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    ranged = materialize(counted.repartitionByRange("_g", "_v").withColumn("_part", F.spark_partition_id()))

    # One row per group and partition that holds some of it.
    parts = ranged.groupBy("_g", "_part").agg(F.sum("_c").alias("_size"))
    group = Window.partitionBy("_g")
    parts = (parts.withColumn("_n", F.sum("_size").over(group))
             .withColumn("_before", F.sum("_size").over(group.orderBy("_part")) - F.col("_size")))
    low, high = F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2)

    def holds(rank: Column, before: str, size: str) -> Column:
        return (F.col(before) <= rank) & (rank < F.col(before) + F.col(size))

    middle = parts.where(holds(low, "_before", "_size") | holds(high, "_before", "_size"))
    ranked = ranged.join(middle, ["_g", "_part"]).withColumn(
        "_start", F.col("_before") + F.sum("_c").over(Window.partitionBy("_g", "_part").orderBy("_v")) - F.col("_c"))
    pair = ranked.groupBy("_g").agg(
        F.max("_n").alias("_n"), F.max(F.when(holds(low, "_start", "_c"), F.col("_v"))).alias("_lo"),
        F.max(F.when(holds(high, "_start", "_c"), F.col("_v"))).alias("_hi"))
    # Halving first keeps the mean of two very large values finite.
    median = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") * 1.0).otherwise(F.col("_lo") / 2.0 + F.col("_hi") / 2.0)
    if not group_cols:
        return pair.agg(F.coalesce(F.max("_n"), F.lit(0)).alias(count_name), F.max(median).alias(median_name))
    return pair.select(*[F.col("_g")[n].alias(c) for c, n in zip(group_cols, names)],
                       F.col("_n").alias(count_name), median.alias(median_name))


def approx_medians(df: DataFrame, value: str, group_cols: Sequence[str] = (),
                   accuracy: int = 4096, count_name: str = "n_values",
                   median_name: str = "approx_median") -> DataFrame:
    """Approximate median per group: one of its values, with a rank error of about 0.1% of n.

    Each group is summed up in KLL sketches, whose size (``accuracy``) bounds the memory
    whatever the group's; the rank error falls in proportion to it. The sketches are merged in a
    tree: those of all tasks first meet in :data:`MERGERS` tasks a group, whose results then
    meet in one. So no task reads a sketch from every task of the scan.
    """
    v = F.col(value).cast("double")
    merger = F.pmod(F.spark_partition_id(), F.lit(MERGERS)).alias("_merger")
    kept = df.where(F.col(value).isNotNull() & ~F.isnan(value)).select(*group_cols, v.alias("_v"), merger)
    partial = kept.groupBy(*group_cols, "_merger").agg(
        F.count(F.lit(1)).alias("_n"), F.kll_sketch_agg_double("_v", accuracy).alias("_sketch"))
    merged = partial.groupBy(*group_cols).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias(count_name), F.kll_merge_agg_double("_sketch", accuracy).alias("_sketch"))
    median = F.when(F.col(count_name) > 0, F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5)))
    return merged.select(*group_cols, count_name, median.alias(median_name))


def typed_sums(df: DataFrame, prefix: str = "") -> list[Column]:
    """Type-directed sum of every column: numbers add, booleans OR.

    Integral columns sum as exact 64-bit integers (0 when there is no
    value), floating columns as doubles and booleans as ``bool_or`` (false
    when there is no value). A record's sum is the field-by-field sum.
    """
    out = []
    for f in df.schema.fields:
        name = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.BooleanType):
            out.append(F.coalesce(F.bool_or(f.name), F.lit(False)).alias(name))
        elif isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            out.append(F.coalesce(F.sum(F.col(f.name).cast("long")), F.lit(0).cast("long")).alias(name))
        elif isinstance(f.dataType, T.NumericType):
            out.append(F.coalesce(F.sum(f.name), F.lit(0.0)).alias(name))
        else:
            raise TypeError(f"no sum for column {f.name} of type {f.dataType.simpleString()}")
    return out
