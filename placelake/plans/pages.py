"""Raw page and nested record jobs that read the landed tables directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelake.operators.extract import flatten
from placelake.operators.html import extract_html_rows
from placelake.tables import read_table

# Navigation links of a page: every list item of every list in its <nav>.
NAV_STEPS = [("nav", None, "first"), ("ul", None, "all"), ("li", None, "all")]


def page_element_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_html_rows(read_table(spark, root, "pages"), NAV_STEPS)


def flatten_listings_job(spark: SparkSession, root: str) -> DataFrame:
    """Listings flattened to ``a_b`` columns; images stay nested, all
    availability windows are indexed."""
    return flatten(read_table(spark, root, "home_listings"), keep=("images",), index_arrays=True)
