"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each group of near copies stays, passages
that repeat across documents are cut, documents with benchmark passages go, and
what remains is encoded. Each stage reads all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelake.llm import byte_bpe, corpus_table, decontaminate, near_duplicates, repeats, send_package, toxicity
from placelake.session import run_folder

# Bytes of text that a Python worker gets at a time; Spark's own limit is eight times that.
BATCH_BYTES = 8 << 20


def prepare(spark: SparkSession) -> None:
    """Let the executors import the package, and keep batches of long texts small for this session."""
    send_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the threshold, judged by all labels."""
    prepare(spark)
    index = toxicity.fit(docs, corpus_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity("text", index)["score"] < toxicity.THRESHOLD)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    prepare(spark)
    return near_duplicates.one_of_each_group(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with repeated passages cut; a text that is nothing else becomes empty."""
    prepare(spark)
    cut = repeats.without_repeats(docs).withColumn("text", F.col("kept"))
    return cut.select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.without_benchmark_text(docs, corpus_table(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to it."""
    prepare(spark)
    both = docs.select("doc_id", "text", byte_bpe.encode_and_decode("text", byte_bpe.rank_file_at()).alias("both"))
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return both.select("doc_id", "text", "both.*").select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmarks),
    ("byte_bpe", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written and read again."""
    docs = corpus_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
