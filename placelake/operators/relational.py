"""Relational building blocks: one row per key, lookups, pivots, unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """Keep the first row of each key under an explicit, total order.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a hot key sends at most one row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def order_of_columns(df: DataFrame, skip=()) -> list[Column]:
    """Ascending, NULL-last order over every column in table order."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in skip]


def landing_dates(df: DataFrame, on=None, col: str = "landed_on") -> tuple:
    """The landing ``on`` (default: the newest) and the newest landing before it.

    Returned as a pair of date values (``None`` where there is none), from one
    small job over the landing column (distinct dates combine map-side, then
    the top two). Filters built from the values are plain literals: they reach
    the Parquet scan and prune landing partitions, and a plan that selects a
    landing in several branches repeats no subquery.
    """
    d = F.col(col)
    if on is None:
        top = (df.select(d.alias("_d")).where(F.col("_d").isNotNull()).distinct()
               .orderBy(F.col("_d").desc()).limit(2).collect())
        days = [r[0] for r in top] + [None, None]
        return days[0], days[1]
    current = F.lit(on).cast("date")
    row = df.agg(F.max(F.when(d < current, d)).alias("_p")).select(current.alias("_c"), "_p").first()
    return row["_c"], row["_p"]


def at_landing(df: DataFrame, day, col: str = "landed_on") -> DataFrame:
    """Rows of the landing ``day`` (a date value); no rows when ``day`` is None."""
    if day is None:
        return df.where(F.lit(False))
    return df.where(F.col(col) == F.lit(day))


def landing(df: DataFrame, on=None, col: str = "landed_on") -> DataFrame:
    """Rows of one landing: ``on`` (a date or date text), or the newest."""
    if on is None:
        return at_landing(df, landing_dates(df, None, col)[0], col)
    return df.where(F.col(col) == F.lit(on).cast("date"))


def previous_landing(df: DataFrame, on=None, col: str = "landed_on") -> DataFrame:
    """Rows of the newest landing before ``on`` (or before the newest landing)."""
    return at_landing(df, landing_dates(df, on, col)[1], col)


def smallest_by(df: DataFrame, keys, by: str) -> DataFrame:
    """One row per key: the row with the smallest ``by`` (such as a smallest id)."""
    return first_per_key(df, keys, [F.col(by).asc_nulls_last()] + order_of_columns(df, skip=set(keys) | {by}))


def stack(frames) -> DataFrame:
    """Union all, matching columns by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def pivot_wide(df: DataFrame, key: str, name_col: str, value_col: str, names) -> DataFrame:
    """Long to wide with the value list given, so no extra job lists the names."""
    return df.groupBy(key).pivot(name_col, list(names)).agg(F.first(value_col))


def merge_profiles(frames, on: str) -> DataFrame:
    """N-way full outer join with one coalesced key."""
    return reduce(lambda a, b: a.join(b, on, "full"), frames)


def unwrap_values(df: DataFrame, struct_col: str, leaf: str = "value") -> DataFrame:
    """Each ``{name: {value: v}}`` field becomes ``{name: v}``."""
    fields = df.schema[struct_col].dataType.fieldNames()
    return df.withColumn(struct_col, F.struct(*[
        F.col(f"{struct_col}.`{f}`.{leaf}").alias(f) for f in fields]))


def any_equals(cols, value) -> Column:
    """True if any column equals ``value``; never NULL."""
    cond = reduce(lambda a, b: a | b, [F.col(c) == F.lit(value) for c in cols])
    return F.coalesce(cond, F.lit(False))


def recode(col: Column, mapping: dict, default=None) -> Column:
    """Map values through ``mapping``; others give ``default``."""
    expr = None
    for source, target in mapping.items():
        cond = col.isin(list(source)) if isinstance(source, tuple) else col == F.lit(source)
        expr = F.when(cond, target) if expr is None else expr.when(cond, target)
    return expr.otherwise(F.lit(default).cast("string"))


def preview(df: DataFrame, order_by, n: int = 20) -> DataFrame:
    """The first ``n`` rows in an explicit order, for inspection (a top-k, not a sample)."""
    return df.orderBy(*order_by).limit(n)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it back.

    For an intermediate result that several branches of one plan read: each
    branch then scans the saved rows instead of recomputing the lineage above
    them (shuffles and Python UDFs included). The folder is the session's
    ``spark.checkpoint.dir``; losing an executor later costs only re-reading
    saved files. Runs a job when called.
    """
    from placelake.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
