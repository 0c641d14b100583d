"""Sinks: dated snapshots, partitioned outputs, versioned state and record landings."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelake.operators.relational import stack


def _writer(df: DataFrame, fmt: str, single_file: bool):
    out = df.coalesce(1) if single_file else df
    w = out.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        # Header CSV with quotes inside values doubled.
        w = w.option("header", "true").option("escape", '"')
    return w


def write_snapshot(df: DataFrame, path: str, fmt: str = "csv", single_file: bool = False) -> None:
    """Overwrite one dated folder with the frame.

    ``single_file`` asks for one part file, for small outputs only.
    """
    _writer(df, fmt, single_file).save(path)


def write_partitioned(df: DataFrame, root: str, by, snapshot_date: str | None = None,
                      fmt: str = "csv", date_col: str = "processed_date") -> None:
    """Write partitioned by ``by`` (and the snapshot date), replacing only those partitions.

    Rows are rebalanced on the partition columns, so each output folder gets
    few files while adaptive execution splits a hot partition across tasks.
    """
    by = list(by)
    if snapshot_date is not None:
        df = df.withColumn(date_col, F.lit(snapshot_date).cast("date"))
        by = by + [date_col]
    w = (df.hint("rebalance", *by).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*by).format(fmt))
    if fmt == "csv":
        w = w.option("header", "true").option("escape", '"')
    w.save(root)


def write_state(df: DataFrame, root: str, version: int | None = None, prefix: str = "v=") -> str:
    """Write a new version of a state table and return its folder.

    The plan that produced ``df`` may read an older version; nothing it reads
    is overwritten. Readers take the newest version with a ``_SUCCESS`` marker.
    ``prefix`` names the kind of version (``v=`` whole tables, ``d=`` deltas).
    """
    version = int(time.time() * 1000) if version is None else version
    path = f"{root.rstrip('/')}/{prefix}{version:015d}"
    df.write.mode("overwrite").parquet(path)
    return path


def union_header(frames) -> DataFrame:
    """Stack frames with different columns; the header is the union of
    columns in first-seen order and absent cells are NULL. Nested cells
    become JSON text so the result fits a CSV."""
    frames = list(frames)
    order: list[str] = []
    for f in frames:
        order += [c for c in f.columns if c not in order]
    out = []
    for f in frames:
        cols = []
        for c in order:
            if c in f.columns:
                dtype = f.schema[c].dataType.typeName()
                value = F.to_json(F.col(c)) if dtype in ("struct", "array", "map") else F.col(c).cast("string")
            else:
                value = F.lit(None).cast("string")
            cols.append(value.alias(c))
        out.append(f.select(*cols))
    return stack(out)


def write_records(frames, path: str, fmt: str = "csv") -> None:
    """Land heterogeneous records as one table (CSV header = union of keys)."""
    frames = list(frames)
    if fmt == "csv":
        df = union_header(frames)
    else:
        df = frames[0]
        for f in frames[1:]:
            df = df.unionByName(f, allowMissingColumns=True)
    write_snapshot(df, path, fmt)
