"""Date ranges summed up per day without a row per range and day."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Blocks of up to 2 ** 22 days, longer than all dates that Spark can write.
_LEVELS = 22


def joined_ranges(ranges: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """The days that each key's ranges cover, as ranges that don't overlap; both ends count."""
    by_start = Window.partitionBy(*keys).orderBy(start, end)
    reached = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col(start) <= reached, 0).otherwise(1)
    return (ranges.where(F.col(start) <= F.col(end)).select(*keys, start, end).distinct()
            .withColumn("_begins", begins).withColumn("_part", F.sum("_begins").over(by_start))
            .groupBy(*keys, "_part").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_part"))


def _block_days(level: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), level)


def date_blocks(start: Column, end: Column) -> Column:
    """A date range as few blocks ``(level, place)``, each 2 ** level days from day 2 ** level * place on.

    A range of n days has at most 2 log2(n) blocks, and one whose end lies before its start has none.
    """
    first, after = F.unix_date(start), F.unix_date(end) + 1

    def blocks(level):
        size = _block_days(level)
        low, high = F.ceil(first / size).cast("int"), F.floor(after / size).cast("int")
        odd_low = F.when((low < high) & (F.pmod(low, F.lit(2)) == 1), low)
        odd_high = F.when((low < high) & (F.pmod(high, F.lit(2)) == 1), high - 1)
        return F.filter(F.array(F.struct(level.alias("level"), odd_low.alias("place")),
                                F.struct(level.alias("level"), odd_high.alias("place"))),
                        lambda block: block["place"].isNotNull())

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(_LEVELS)), blocks)))


def per_day(ranges: DataFrame, keys: list[str], start: str, end: str, totals: dict[str, Callable[[str], Column]],
            day: str) -> DataFrame:
    """Aggregates of all ranges that cover a day, per key and day.

    ``totals`` maps columns to functions that can aggregate them in steps, such
    as ``F.sum`` and ``F.min``.
    Ranges are first summed up per block, and only then spread over the days.
    """
    blocks = (ranges.withColumn("_block", F.explode(date_blocks(F.col(start), F.col(end))))
              .groupBy(*keys, "_block").agg(*[total(name).alias(name) for name, total in totals.items()]))
    size = _block_days(F.col("_block.level"))
    days = F.sequence(size * F.col("_block.place"), size * (F.col("_block.place") + 1) - 1)
    return (blocks.withColumn("_day", F.explode(days)).groupBy(*keys, F.date_from_unix_date("_day").alias(day))
            .agg(*[total(name).alias(name) for name, total in totals.items()]))
