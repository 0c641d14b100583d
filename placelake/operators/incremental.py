"""Incremental enrichment: a costly text transform applied only to rows not yet cached."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from placelake.operators.relational import first_per_key

# Rows that a transform gets at a time: long texts take several times their size as pandas strings.
ROWS = 500


def content_key(*cols) -> F.Column:
    """A key over the content, so edited text is transformed again; NULL differs from empty text."""
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def pass_through(mapping: dict):
    """A transform that copies source fields to output fields unchanged."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf[[pdf.columns[0]]].copy()
        for src, dst in mapping.items():
            out[dst] = pdf[src]
        return out
    return run


def transformed(todo: DataFrame, key: str, fields, outputs, transform) -> DataFrame:
    """``key`` and ``outputs`` of the rows on which ``transform`` succeeds.

    ``transform`` maps a pandas frame of ``key`` and ``fields`` to one of ``key``
    and ``outputs``, some hundred rows at a time on the executors; each output comes from
    the field at its place. A NULL output of a field that has a value is a failure.
    """
    schema = StructType([todo.schema[key]] + [StructField(o, StringType()) for o in outputs])

    def run(batches):
        for batch in batches:
            result = pa.schema([batch.schema.field(key), *[pa.field(o, pa.string()) for o in outputs]])
            for at in range(0, len(batch), ROWS):
                pdf = batch.slice(at, ROWS).to_pandas()
                done = transform(pdf)[schema.fieldNames()]
                given = pdf.set_index(key).loc[done[key]]
                failed = [done[o].isna().to_numpy() & given[f].notna().to_numpy() for f, o in zip(fields, outputs)]
                yield pa.RecordBatch.from_pandas(done[~np.any(failed, axis=0)], result, preserve_index=False)

    return todo.select(key, *fields).mapInArrow(run, schema)


def enrich_incrementally(spark, rows: DataFrame, key: str, fields, outputs, transform,
                         cache_root: str) -> DataFrame:
    """Run ``transform`` on rows whose key is not cached, add the results to the
    cache, and return the cache (key plus ``outputs``).

    See :func:`transformed`. Failures aren't cached, so the next run tries them
    again. Results are appended and then read from the cache, so a second action
    never calls the transform again.
    """
    out_schema = StructType([StructField(key, StringType())] +
                            [StructField(o, StringType()) for o in outputs])
    spark.createDataFrame([], out_schema).write.mode("ignore").parquet(cache_root)
    cache = spark.read.schema(out_schema).parquet(cache_root)
    # A key seen with several texts is transformed once, on its smallest text.
    keyed = rows.select(F.col(key).cast("string").alias(key), *fields)
    todo = (first_per_key(keyed, [key], [F.col(f).asc_nulls_last() for f in fields])
            .join(cache.select(key), key, "left_anti"))
    transformed(todo, key, fields, outputs, transform).write.mode("append").parquet(cache_root)
    return spark.read.schema(out_schema).parquet(cache_root)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
