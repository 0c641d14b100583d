"""Landed series whose keys stand in file and folder names.

A snapshot is a folder named by its date, such as ``11-10-2023``. Below it lie
header CSV files of cost items, country figures and weather series. A file may
also be a folder of part files. The readers give typed rows with the keys in
front, in the shape of the lake's tables, so every job can run on a landing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelake.operators.relational import stack

LEVELS = ("city", "country")
FIGURE_SOURCES = ("yearly", "scraped")

COSTS = "item_name string, city_name string, country_name string, country_code string, cost double, landed_on date"
FIGURES = ("country_code string, country_name string, values_per_year string, last string, previous string, "
           "reference string, unit string")
DAILY = ("date date, timezone string, sunrise timestamp_ntz, sunset timestamp_ntz, mean_temperature_celsius double, "
         "precipitation_hours double")
HOURLY = "timestamp timestamp_ntz, timezone string, cloud_cover_percent double, relativehumidity_2m_percent double"
AIR = "timestamp timestamp_ntz, timezone string, european_aqi double"


def read_landing(spark: SparkSession, snapshot: str, layout: str, keys: dict[str, str], schema: str,
                 values: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Rows of all files that fit a layout, with the keys of their paths and ``snapshot_date``.

    ``layout`` is a path such as ``{level}/{item_id}.csv``, ``keys`` has the type
    of each name in it, and ``values`` the possible values where files of other
    kinds lie beside. Text may hold line breaks. A header that doesn't name the
    columns of ``schema`` in their order fails the read.
    """
    values = values or {}
    names = re.findall(r"{(\w+)}", layout)
    glob = re.sub(r"{(\w+)}", lambda m: "{" + ",".join(values[m[1]]) + "}" if m[1] in values else "*", layout)
    pattern = r"/(\d{2}-\d{2}-\d{4})/" + re.sub(r"\\{(\w+)\\}", "([^/]+)", re.escape(layout)) + "(?:/[^/]+)?$"
    rows = (spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("escape", '"')
            .option("multiLine", True).csv(f"{snapshot.rstrip('/')}/{glob}"))
    # Paths are encoded, except that a plus sign stands for itself.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    found = [F.regexp_extract(path, pattern, i).cast(keys[name]).alias(name) for i, name in enumerate(names, 2)]
    day = F.to_date(F.regexp_extract(path, pattern, 1), "dd-MM-yyyy").alias("snapshot_date")
    return rows.select(*found, *rows.columns, day)


def read_costs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Scraped prices, one file per level and item."""
    return read_landing(spark, snapshot, "{level}/{item_id}.csv", {"level": "string", "item_id": "int"}, COSTS,
                        {"level": LEVELS})


def read_figures(spark: SparkSession, snapshot: str) -> DataFrame:
    """Country figures, one file per source and series."""
    return read_landing(spark, snapshot, "{source}/{series}.csv", {"source": "string", "series": "string"}, FIGURES,
                        {"source": FIGURE_SOURCES})


def read_daily_weather(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_landing(spark, snapshot, "{city_id}/daily.csv", {"city_id": "bigint"}, DAILY)


def read_hourly_weather(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_landing(spark, snapshot, "{city_id}/hourly.csv", {"city_id": "bigint"}, HOURLY)


def read_air(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_landing(spark, snapshot, "{city_id}/air.csv", {"city_id": "bigint"}, AIR)


# The lake's table for each kind of landing.
TABLES = {"cost_prices": read_costs, "country_series": read_figures, "daily_weather": read_daily_weather,
          "hourly_weather": read_hourly_weather, "air_hourly": read_air}


def store_landing(spark: SparkSession, snapshot: str, root: str, tables=tuple(TABLES)) -> None:
    """Write a snapshot's series as the lake's tables of the folder ``root``, from which the jobs read."""
    for name in tables:
        TABLES[name](spark, snapshot).drop("snapshot_date").write.parquet(f"{root.rstrip('/')}/{name}.parquet")


def landing_manifest(costs: DataFrame, figures: DataFrame, daily: DataFrame, air: DataFrame) -> DataFrame:
    """Rows and missing values of each file of a landing, as its readers return them."""
    def counted(rows, kind, key, value):
        missing = F.count_if(F.coalesce(value.cast("string") == "", F.lit(True)))
        return rows.groupBy(kind.alias("kind"), F.col(key).cast("string").alias("landing_key"), "snapshot_date").agg(
            F.count("*").alias("n_rows"), missing.alias("n_missing"))

    figure = F.when(F.col("source") == "yearly", F.col("values_per_year")).otherwise(F.col("last"))
    return stack([counted(costs, F.concat("level", F.lit("_cost")), "item_id", F.col("cost")),
                  counted(figures, F.concat("source", F.lit("_figure")), "series", figure),
                  counted(daily, F.lit("daily"), "city_id", F.col("mean_temperature_celsius")),
                  counted(air, F.lit("air"), "city_id", F.col("european_aqi"))])


def manifest_of(spark: SparkSession, snapshot: str) -> DataFrame:
    return landing_manifest(*(read(spark, snapshot) for read in (read_costs, read_figures, read_daily_weather, read_air)))
