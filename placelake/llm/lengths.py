"""Token counts: an exact histogram of encoded lengths, and what it answers.

Documents are aggregated by their encoded length. Sums over all longer
documents then give, for every context limit at once, how many documents
exceed it and how many tokens remain when each is cut there, without reading
a document again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelake.llm import corpus_table
from placelake.llm.byte_bpe import count_tokens, rank_file_at
from placelake.operators.relational import materialize

# Lengths per block: sums run over blocks first and then within each block, so
# no task has to hold all distinct lengths.
BLOCK = 1024


def length_histogram(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Documents and tokens per encoded length: ``n_tokens, docs, tokens``.

    NULL and empty texts have length 0; repeated rows count each time.
    """
    lengths = docs.select(count_tokens("text", rank_file).alias("n_tokens"))
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("docs"), F.sum("n_tokens").alias("tokens"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Answers for a context limit of each occurring length.

    Adds ``docs_longer`` and ``tokens_longer`` (documents beyond the limit),
    ``truncated_total`` (tokens left when every document is cut at the limit)
    and ``quantile`` (share of documents within it). An empty histogram gives
    no rows. The histogram should be saved first, as it is read three times.
    """
    block = F.floor(F.col("n_tokens") / BLOCK).alias("_block")
    totals = histogram.groupBy(block).agg(F.sum("docs").alias("_d"), F.sum("tokens").alias("_t"))
    beyond = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_block", F.coalesce(F.sum("_d").over(beyond), F.lit(0)).alias("_d"),
                           F.coalesce(F.sum("_t").over(beyond), F.lit(0)).alias("_t"))
    within = (Window.partitionBy("_block").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = histogram.withColumn("_block", block).join(totals, "_block").select(
        "n_tokens", "docs", "tokens",
        (F.col("_d") + F.coalesce(F.sum("docs").over(within), F.lit(0))).alias("docs_longer"),
        (F.col("_t") + F.coalesce(F.sum("tokens").over(within), F.lit(0))).alias("tokens_longer"))
    whole = histogram.agg(F.sum("docs").alias("_docs"), F.sum("tokens").alias("_tokens"))
    return rows.crossJoin(F.broadcast(whole)).select(
        "n_tokens", "docs", "tokens", "docs_longer", "tokens_longer",
        (F.col("_tokens") - F.col("tokens_longer")
         + F.col("docs_longer") * F.col("n_tokens")).alias("truncated_total"),
        (1 - F.col("docs_longer") / F.col("_docs")).alias("quantile"))


def length_at_quantile(limits: DataFrame, share: float) -> DataFrame:
    """The smallest length within which ``share`` of the documents lie (one row)."""
    return limits.where(F.col("quantile") >= share).agg(F.min("n_tokens").alias("n_tokens"))


def truncated_total(limits: DataFrame, limit: int) -> DataFrame:
    """Tokens left when every document is cut at any ``limit`` (one row).

    Between two occurring lengths the answer follows from the longest one
    within the limit; below all of them every document is cut.
    """
    longer = F.col("n_tokens") > limit
    return limits.agg((F.coalesce(F.sum(F.when(~longer, F.col("tokens"))), F.lit(0))
                       + limit * F.coalesce(F.sum(F.when(longer, F.col("docs"))), F.lit(0))).alias("tokens"))


def token_lengths_job(spark: SparkSession, root: str) -> DataFrame:
    """Context limits over the whole ``documents`` table."""
    histogram = length_histogram(corpus_table(spark, root, "documents"), rank_file_at())
    return context_limits(materialize(histogram))
