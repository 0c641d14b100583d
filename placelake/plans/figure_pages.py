"""Country tax and vacancy figures from an archive of scraped pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelake.functions.parse import parse_number
from placelake.operators.extract import indicator_table
from placelake.operators.html import extract_html_rows
from placelake.operators.matching import with_country_code
from placelake.operators.relational import first_per_key
from placelake.tables import read_table

FIGURE_TABLE = ("table", {"class": "table table-hover table-heatmap"}, "first")
# Spellings on the pages that the country table doesn't have.
COUNTRY_OVERRIDES = {"UK": "GBR", "Czech Republic": "CZE"}


def figure_history(pages: DataFrame, countries: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """The newest figure of each series, country name and reference month, with the country's code.

    ``pages`` has ``page_id, landed_on, series, html``. Within a landing the
    greatest value counts, then the smallest unit. A value that isn't a number
    and a name without a code give NULL.
    """
    kept = ["series", "landed_on"]
    rows = indicator_table(extract_html_rows(pages, [FIGURE_TABLE, ("tr", None, "all")], keep=kept), keep=kept)
    newest = first_per_key(
        rows.withColumn("value", parse_number(F.col("last"))), ["series", "country_name", "reference"],
        [F.col("landed_on").desc_nulls_last(), F.col("value").desc_nulls_last(), F.col("unit").asc_nulls_last()])
    return with_country_code(newest, countries, COUNTRY_OVERRIDES if overrides is None else overrides).select(
        "series", "country_name", "reference", "country_code", "value", "unit", "landed_on")


def names_without_code(history: DataFrame) -> DataFrame:
    """Country names to add to the overrides, with the number of figures they hold back."""
    return history.where(F.col("country_code").isNull()).groupBy("country_name").agg(F.count("*").alias("n_figures"))


def pages_without_table(pages: DataFrame) -> DataFrame:
    """Pages that hold no figures, to scrape again."""
    found = extract_html_rows(pages, [FIGURE_TABLE]).select(F.col("page_id").alias("_found"))
    return (pages.select("page_id", "series", "landed_on").distinct()
            .join(found, F.col("page_id").cast("string") == F.col("_found"), "left_anti"))


def figure_history_job(spark: SparkSession, root: str) -> DataFrame:
    return figure_history(read_table(spark, root, "figure_pages"), read_table(spark, root, "countries"))
