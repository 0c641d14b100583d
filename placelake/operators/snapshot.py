"""Snapshot operators: change labels between two full snapshots, and the next state.

A source snapshot is always complete, so a stored key absent from it is a
delete. Deletes can be confined to scopes (such as a city and partner) that
the source covers, and suppressed when the source is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def diff_snapshot(stored: DataFrame, source: DataFrame, keys, scope=(),
                  skip: Column | None = None, delete_on_empty: bool = False) -> DataFrame:
    """Label each key ``insert``, ``update`` or ``delete``.

    ``stored`` and ``source`` hold the key columns and the ``scope`` columns.
    Source rows where ``skip`` holds are neither inserted nor updated, but
    still keep their stored copy from being deleted. A stored key is deleted
    only when the source has a row in the same scope; with no scope, only
    when the source is non-empty or ``delete_on_empty`` is set.
    """
    keys, scope = list(keys), list(scope)
    cols = keys + [c for c in scope if c not in keys]
    src = source.select(*cols, (skip if skip is not None else F.lit(False)).alias("_skip"))
    src = src.groupBy(*cols).agg(F.min(F.col("_skip").cast("int")).alias("_skip"))
    old = stored.select(*cols).distinct().withColumn("_stored", F.lit(True))
    both = old.join(src.withColumn("_source", F.lit(True)), cols, "full")
    in_old, in_src = F.col("_stored").isNotNull(), F.col("_source").isNotNull()
    active = in_src & (F.col("_skip") == 0)
    change = (F.when(active & in_old, "update").when(active, "insert")
              .when(in_old & ~in_src, "delete"))
    labelled = both.withColumn("change", change).where(F.col("change").isNotNull())
    if scope:
        covered = source.select(*scope).distinct().withColumn("_covered", F.lit(True))
        labelled = labelled.join(covered, scope, "left").where(
            (F.col("change") != "delete") | F.col("_covered").isNotNull()).drop("_covered")
    elif not delete_on_empty:
        has_rows = source.select(F.count(F.lit(1)) > 0).scalar()
        labelled = labelled.where((F.col("change") != "delete") | has_rows)
    return labelled.select(*cols, "change")


def next_state(stored: DataFrame, source: DataFrame, changes: DataFrame, keys) -> DataFrame:
    """Apply a change table: deletes removed, updates and inserts take the source row.

    Every column the source supplies overwrites the stored value, even with
    NULL; columns only the stored rows have survive for updated keys.
    Unchanged stored rows stay as they are.
    """
    keys = list(keys)
    touched = changes.select(*keys).distinct()
    kept = stored.join(touched, keys, "left_anti")
    incoming = source.join(changes.where(F.col("change") != "delete").select(*keys), keys, "left_semi")
    extra = [c for c in stored.columns if c not in source.columns]
    if extra:
        incoming = incoming.join(stored.select(*keys, *extra), keys, "left")
    return kept.select(*stored.columns).unionByName(incoming.select(*stored.columns))


def mirror(target: DataFrame, source: DataFrame, keys, delete_missing: bool) -> DataFrame:
    """Whole-row replace by key; with ``delete_missing``, keys absent from the source go."""
    keys = list(keys)
    if delete_missing:
        return source
    return target.join(source.select(*keys), keys, "left_anti").unionByName(source)


def merge_maps(stored: Column, source: Column) -> Column:
    """Entries of ``source`` replace stored ones of the same key, even with NULL; the others stay.

    A NULL map has no entries; two of them give NULL.
    """
    left = F.map_filter(stored, lambda key, _: ~F.map_contains_key(source, key))
    return F.when(source.isNull(), stored).when(stored.isNull(), source).otherwise(F.map_concat(left, source))
