"""Operators that prepare text corpora for training language models.

Each module holds one operator: functions over DataFrames or columns, and a
job ``(spark, root)`` that applies it to the landed tables of a lake folder.
Nothing outside this subpackage imports it.

Python helpers run on the executors by reference, so that encoders and memos
live as long as a Python worker, not one task. The jobs send the package there
themselves; a program that calls the operators directly does so once with
:func:`send_package`, or installs the package on the cluster.
"""

from __future__ import annotations

import gc
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from placelake.tables import read_table

_sent = set()
_kept = {}


def kept(build, *args):
    """``build(*args)``, which a Python worker keeps for its next tasks until :func:`release`."""
    key = build, args
    if key not in _kept:
        _kept[key] = build(*args)
    return _kept[key]


def release() -> None:
    """Drop what earlier tasks left in this Python worker; Spark reuses workers between stages."""
    if _kept:
        _kept.clear()
        gc.collect()  # helpers may refer to themselves


def send_package(spark: SparkSession) -> None:
    """Let the executors of this session import the package, once per application."""
    application = spark.sparkContext.applicationId
    if application not in _sent:
        package = Path(__file__).resolve().parent.parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='placelake-code-')}/placelake", "zip",
                                      package.parent, package.name)
        spark.sparkContext.addPyFile(archive)
        _sent.add(application)


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table, for operators whose helpers run on the executors."""
    send_package(spark)
    return read_table(spark, root, name)
