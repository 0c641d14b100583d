"""City gazetteer: deduplicated cities with continent, satellite towns removed.

A city landing may hold repeated rows and ids landed again with new values.
The gazetteer keeps one row per id, looks up the continent, and removes towns
below a population threshold lying within a radius of a bigger city, in any
country, using the grid join of :mod:`placelake.operators.geo`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelake.functions.geo import haversine_km
from placelake.functions.text import fold_ascii
from placelake.operators.geo import anchors_above, near_anchor_ids, within_radius
from placelake.operators.relational import first_per_key, order_of_columns, smallest_by
from placelake.sinks.files import write_snapshot
from placelake.tables import read_table

THRESHOLD = 1_000_000
RADIUS_KM = 20.0

GAZETTEER_COLUMNS = ["geonameid", "name", "population", "latitude", "longitude",
                     "country_2_code", "country_3_code", "division_geonameid", "continent_name"]


def dedupe_places(places: DataFrame) -> DataFrame:
    """One row per geonameid: newest landing, then the smallest other columns, NULL last.

    The id filter is explicit (ids are never NULL), so every use of the result
    in one plan has the same subtree and Spark reuses its shuffle.
    """
    order = [F.col("landed_on").desc()] + order_of_columns(places, skip={"geonameid", "landed_on"})
    return first_per_key(places.where(F.col("geonameid").isNotNull()), ["geonameid"], order)


def country_lookup(countries: DataFrame) -> DataFrame:
    """One countries row per alpha-3 code: the smallest geonameid."""
    return smallest_by(countries, ["country_3_code"], "geonameid")


def with_continent(cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``continent_name`` from the country of each city (NULL if none)."""
    continents = country_lookup(countries).select("country_3_code", "continent_name")
    return cities.join(continents, "country_3_code", "left")


def deduplicated_cities(places: DataFrame, countries: DataFrame) -> DataFrame:
    return with_continent(dedupe_places(places), countries).select(*GAZETTEER_COLUMNS)


def gazetteer(places: DataFrame, countries: DataFrame, threshold=THRESHOLD,
              km: float = RADIUS_KM) -> DataFrame:
    """Deduplicated cities minus near towns strictly below ``threshold``."""
    cities = deduplicated_cities(places, countries)
    anchors = anchors_above(cities, "population", threshold)
    small = cities.where(F.col("population") < F.lit(threshold))
    satellites = near_anchor_ids(small, anchors, km)
    return cities.join(satellites, "geonameid", "left_anti")


def near_cities(places: DataFrame, countries: DataFrame, threshold=THRESHOLD,
                km: float = RADIUS_KM) -> DataFrame:
    """Every deduplicated city strictly within ``km`` of an anchor, anchors included."""
    cities = deduplicated_cities(places, countries)
    anchors = anchors_above(cities, "population", threshold)
    return cities.join(near_anchor_ids(cities, anchors, km), "geonameid", "left_semi")


def places_within_radius(places: DataFrame, threshold=THRESHOLD, km: float = RADIUS_KM) -> DataFrame:
    """All (anchor, city) pairs strictly within ``km``, with the distance."""
    cities = dedupe_places(places)
    anchors = anchors_above(cities, "population", threshold)
    return within_radius(cities, anchors, km)


def distance_to_capital(places: DataFrame, countries: DataFrame) -> DataFrame:
    """Great-circle distance from each deduplicated city to its country's capital."""
    cities = dedupe_places(places).select("geonameid", "country_3_code", "latitude", "longitude")
    capitals = country_lookup(countries).select("country_3_code", "capital_geonameid")
    capital_points = cities.select(F.col("geonameid").alias("capital_geonameid"),
                                   F.col("latitude").alias("_clat"),
                                   F.col("longitude").alias("_clon"))
    return (cities.join(capitals, "country_3_code", "left")
            .join(capital_points, "capital_geonameid", "left")
            .select("geonameid", "capital_geonameid",
                    haversine_km(F.col("longitude"), F.col("latitude"),
                                 F.col("_clon"), F.col("_clat")).alias("distance_km")))


def folded_place_names(places: DataFrame) -> DataFrame:
    """ASCII-folded form of every distinct (geonameid, name)."""
    pairs = places.select("geonameid", "name").distinct()
    return pairs.withColumn("folded_name", fold_ascii(F.col("name")))


def write_gazetteer(final: DataFrame, near: DataFrame, root: str, snapshot: str) -> None:
    """Write the near set and the final set as dated header CSV snapshots."""
    write_snapshot(near, f"{root}/near_cities/{snapshot}", "csv")
    write_snapshot(final, f"{root}/all_cities/{snapshot}", "csv")


# Jobs over a lake folder holding the landed tables.

def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "places"), read_table(spark, root, "countries")


def gazetteer_job(spark: SparkSession, root: str) -> DataFrame:
    return gazetteer(*_inputs(spark, root))


def near_cities_job(spark: SparkSession, root: str) -> DataFrame:
    return near_cities(*_inputs(spark, root))


def places_within_radius_job(spark: SparkSession, root: str) -> DataFrame:
    return places_within_radius(read_table(spark, root, "places"))


def distance_to_capital_job(spark: SparkSession, root: str) -> DataFrame:
    return distance_to_capital(*_inputs(spark, root))


def folded_place_names_job(spark: SparkSession, root: str) -> DataFrame:
    return folded_place_names(read_table(spark, root, "places"))


# SQL stating the results above, over the landed tables as views.

DEDUPED_PLACES_CTE = """
deduped AS (
  SELECT geonameid, name, population, latitude, longitude, country_2_code,
         country_3_code, division_geonameid
  FROM (SELECT *, row_number() OVER (
          PARTITION BY geonameid
          ORDER BY landed_on DESC, name ASC NULLS LAST, population ASC NULLS LAST,
                   latitude ASC NULLS LAST, longitude ASC NULLS LAST,
                   country_2_code ASC NULLS LAST, country_3_code ASC NULLS LAST,
                   division_geonameid ASC NULLS LAST) AS rn
        FROM places) WHERE rn = 1)"""

COUNTRY_LOOKUP_CTE = """
country_one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY country_3_code ORDER BY geonameid) AS rn
    FROM countries) WHERE rn = 1)"""


def haversine_sql(lat1, lon1, lat2, lon2):
    a = (f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))")
    return f"(6371.0 * 2 * atan2(sqrt({a}), sqrt(1 - {a})))"


CITIES_CTE = DEDUPED_PLACES_CTE + "," + COUNTRY_LOOKUP_CTE + """,
cities AS (
  SELECT d.*, c.continent_name FROM deduped d
  LEFT JOIN country_one c ON d.country_3_code = c.country_3_code),
anchors AS (
  SELECT geonameid AS anchor_id, latitude AS alat, longitude AS alon FROM cities
  WHERE population > 1000000 AND latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT a.anchor_id, c.geonameid, """ + haversine_sql("a.alat", "a.alon", "c.latitude", "c.longitude") + """ AS distance_km
  FROM cities c, anchors a
  WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
    AND """ + haversine_sql("a.alat", "a.alon", "c.latitude", "c.longitude") + """ < 20.0),
gazetteer AS (
  SELECT * FROM cities
  WHERE NOT (coalesce(population < 1000000, false)
             AND geonameid IN (SELECT geonameid FROM pairs)))"""

GAZETTEER_SQL = "WITH" + CITIES_CTE + "\nSELECT * FROM gazetteer"

NEAR_CITIES_SQL = "WITH" + CITIES_CTE + """
SELECT * FROM cities WHERE geonameid IN (SELECT geonameid FROM pairs)"""

PLACES_WITHIN_RADIUS_SQL = "WITH" + CITIES_CTE + """
SELECT anchor_id, geonameid, distance_km FROM pairs"""

DISTANCE_TO_CAPITAL_SQL = "WITH" + DEDUPED_PLACES_CTE + "," + COUNTRY_LOOKUP_CTE + """
SELECT d.geonameid, c.capital_geonameid,
       """ + haversine_sql("d.latitude", "d.longitude", "cap.latitude", "cap.longitude") + """ AS distance_km
FROM deduped d
LEFT JOIN country_one c ON d.country_3_code = c.country_3_code
LEFT JOIN deduped cap ON cap.geonameid = c.capital_geonameid"""
