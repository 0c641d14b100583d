"""Streaming jobs: results kept current while landings arrive as a stream.

Each job reads its landing folder as a file stream and keeps its result in a
versioned Parquet state table. Micro-batch ``n`` writes version ``n`` from
versions older than ``n`` only, so a batch replayed after a failure rewrites
the same version and nothing is counted twice; the stream's checkpoint
records which files each batch took, so a restart resumes without loss.

The keyed result of the hourly means is kept as deltas: a batch writes only
the groups it updated (``d=n``), and every ``compact_every`` batches the
newest row per key is folded into a whole table (``v=n``). A batch costs its
own updates, not a rewrite of the table; readers take the newest whole table
plus the deltas after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from placelake.operators.relational import first_per_key
from placelake.plans.climate import HOURLY_MEASURES, YEAR_MONTH
from placelake.plans.events import EVENT_COLUMNS, shape_events
from placelake.sinks.files import write_state
from placelake.sources.files import _versions, is_folder


# Batches whose versions stay for readers that have begun with them.
KEPT_VERSIONS = 4


def _previous_version(spark: SparkSession, root: str, batch_id: int, schema: StructType) -> DataFrame:
    older = [p for p in _versions(spark, root) if int(p.rsplit("v=", 1)[1]) < batch_id]
    if not older:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(older[-1])


def read_state_table(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest complete version of a streaming job's state table."""
    return _previous_version(spark, root, 1 << 62, schema)


def _number(path: str) -> int:
    return int(path.rstrip("/").rsplit("=", 1)[1])


def read_keyed_state(spark: SparkSession, root: str, keys, schema: StructType,
                     before: int = 1 << 62) -> DataFrame:
    """Newest row per key over the newest whole table older than ``before`` and
    the complete deltas between it and ``before``."""
    wholes = [p for p in _versions(spark, root) if _number(p) < before]
    since = _number(wholes[-1]) if wholes else -1
    deltas = [p for p in _versions(spark, root, "d=") if since < _number(p) < before]
    base = (spark.read.schema(schema).parquet(wholes[-1]) if wholes
            else spark.createDataFrame([], schema))
    if not deltas:
        return base
    version = F.regexp_extract(F.url_decode(F.col("_metadata.file_path")), r"/d=(\d+)/", 1).cast("long")
    updates = spark.read.schema(schema).parquet(*deltas).select(*schema.fieldNames(), version.alias("_v"))
    rows = base.withColumn("_v", F.lit(-1).cast("long")).unionByName(updates)
    return first_per_key(rows, list(keys), [F.col("_v").desc()]).drop("_v")


class _OwnVersions:
    """The versions of a state table that one run of a stream writes.

    A run removes only what it wrote itself. Readers that began with an earlier
    version can finish, as the versions they may still read are kept.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root, self._paths = spark, root, set()

    def write(self, rows: DataFrame, version: int, prefix: str = "v=") -> None:
        self._paths.add(write_state(rows, self._root, version=version, prefix=prefix))

    def keep_from(self, version: int) -> None:
        """Remove this run's versions before ``version``."""
        for path in [p for p in self._paths if _number(p) < version]:
            where = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
            self._paths.remove(path)


def _upsert(spark: SparkSession, state_root: str, keys, schema: StructType, compact_every: int):
    own = _OwnVersions(spark, state_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*schema.fieldNames())
        if batch_id % compact_every:
            own.write(rows, batch_id, "d=")
            return
        old = read_keyed_state(spark, state_root, keys, schema, before=batch_id)
        both = old.withColumn("_v", F.lit(0)).unionByName(rows.withColumn("_v", F.lit(1)))
        own.write(first_per_key(both, list(keys), [F.col("_v").desc()]).drop("_v"), batch_id)
        # The whole table before this one may have readers.
        own.keep_from(batch_id - max(compact_every, KEPT_VERSIONS))
    return apply


def _file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None,
                 file_glob: str | None = None):
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    return r.parquet(path)


# Hourly means

HOURLY_STATE_SCHEMA = StructType([
    StructField("year", IntegerType()), StructField("month", IntegerType()),
    StructField("city_id", LongType()), StructField("timezone", StringType()),
    StructField("avg_cloud_cover_percent", IntegerType()),
    StructField("avg_humidity_2m_percent", IntegerType())])


def hourly_means_updates(hourly: DataFrame) -> DataFrame:
    """Streaming monthly means: each distinct row counted once, however late it comes.

    No watermark is set, so no late row is dropped; the de-duplication state
    holds every distinct row seen (kept by the state store, partitioned across
    executors).
    """
    distinct = hourly.dropDuplicates()
    cal = distinct.withColumn("year", F.year("timestamp")).withColumn("month", F.month("timestamp"))
    return cal.groupBy(*YEAR_MONTH).agg(
        *[F.avg(src).cast("int").alias(out) for src, out in HOURLY_MEASURES.items()])


def start_hourly_means_stream(spark: SparkSession, source: str, schema: StructType,
                              state_root: str, checkpoint: str, files_per_batch: int | None = None,
                              available_now: bool = True, file_glob: str | None = None,
                              compact_every: int = 16):
    """Start the stream over the Parquet files of folder ``source``; the groups
    each batch updates are written as a delta of the state table."""
    updates = hourly_means_updates(_file_stream(spark, source, schema, files_per_batch, file_glob))
    w = (updates.writeStream.outputMode("update")
         .foreachBatch(_upsert(spark, state_root, YEAR_MONTH, HOURLY_STATE_SCHEMA, compact_every))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


# Community events

def _keep_newest_landing(spark: SparkSession, state_root: str, schema: StructType):
    own = _OwnVersions(spark, state_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        old = _previous_version(spark, state_root, batch_id, schema)
        rows = old.unionByName(batch.select(*schema.fieldNames())).distinct()
        newest = rows.select(F.max("landed_on")).scalar()
        own.write(rows.where(F.col("landed_on") == newest), batch_id)
        own.keep_from(batch_id - KEPT_VERSIONS)
    return apply


def start_event_feed_stream(spark: SparkSession, source: str, schema: StructType,
                            state_root: str, checkpoint: str, files_per_batch: int | None = None,
                            available_now: bool = True, file_glob: str | None = None):
    """Start the stream; the state holds the distinct rows of the newest landing seen.

    An older landing arriving late never replaces a newer one, and the state
    is bounded by one landing.
    """
    stream = _file_stream(spark, source, schema, files_per_batch, file_glob).select(*EVENT_COLUMNS)
    row_schema = StructType([schema[c] for c in EVENT_COLUMNS])
    w = (stream.writeStream.foreachBatch(_keep_newest_landing(spark, state_root, row_schema))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def current_events(spark: SparkSession, state_root: str, schema: StructType) -> DataFrame:
    """The community events of the newest landing, shaped for the site."""
    row_schema = StructType([schema[c] for c in EVENT_COLUMNS])
    return shape_events(read_state_table(spark, state_root, row_schema))


# Jobs over a lake folder: stream a landed table to the end, return the state.

def _run(spark: SparkSession, root: str, table: str, start, files_per_batch=None):
    from placelake.session import run_folder
    path = f"{root.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    # a table of part files is streamed from its own folder, a single file by its name
    source, names = (path, None) if is_folder(spark, path) else (root, f"{table}.parquet")
    run = run_folder(spark, table + "_stream")
    query = start(spark, source, schema, f"{run}/state", f"{run}/checkpoint", files_per_batch,
                  file_glob=names)
    query.awaitTermination()
    return schema, f"{run}/state"


def hourly_means_stream_job(spark: SparkSession, root: str) -> DataFrame:
    _, state = _run(spark, root, "hourly_weather", start_hourly_means_stream)
    return read_keyed_state(spark, state, YEAR_MONTH, HOURLY_STATE_SCHEMA)


def event_feed_stream_job(spark: SparkSession, root: str) -> DataFrame:
    schema, state = _run(spark, root, "meetups", start_event_feed_stream)
    return current_events(spark, state, schema)
