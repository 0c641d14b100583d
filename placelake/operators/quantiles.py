"""Exact quantiles per group, with large groups spread over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelake.operators.relational import materialize


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, fractions: dict[str, float]) -> DataFrame:
    """``keys`` and one column per fraction, interpolated between the two nearest ranks.

    NULL is a key of its own; NULL values don't count, and a group without
    values gives no row. Equal values are first counted together. The counts are
    then cut into ranges in sorted order, so a large group lies in several of
    them. A value's rank is the size of its group's earlier ranges, plus its
    place within its own.
    """
    group = F.struct(*keys).alias("_group")
    counts = rows.where(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("_value")).agg(
        F.count("*").alias("_n"))
    # Saved, so that every reader sees the same ranges.
    ranges = materialize(counts.repartitionByRange("_group", "_value").withColumn("_range", F.spark_partition_id()))

    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_group", "_range").agg(F.sum("_n").alias("_size")).select(
        "_group", "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_size").over(Window.partitionBy("_group")).alias("_total"))
    within = Window.partitionBy("_group", "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (ranges.withColumn("_through", F.sum("_n").over(within)).join(sizes, ["_group", "_range"])
              .withColumn("_through", F.col("_before") + F.col("_through")))

    def value_at(rank):
        """The value that covers a rank, counted from 0."""
        covers = (rank < F.col("_through")) & (rank >= F.col("_through") - F.col("_n"))
        return F.max(F.when(covers, F.col("_value")))

    columns, out = [], []
    for name, fraction in fractions.items():
        rank = (F.col("_total") - 1) * F.lit(float(fraction))
        columns += [value_at(F.floor(rank)).alias(f"{name}_low"), value_at(F.ceil(rank)).alias(f"{name}_high"),
                    F.max(rank - F.floor(rank)).alias(f"{name}_part")]
        low, high = F.col(f"{name}_low"), F.col(f"{name}_high")
        out.append((low + (high - low) * F.col(f"{name}_part")).alias(name))
    return ranked.groupBy("_group").agg(*columns).select("_group.*", *out)
