"""What homes cost: the price history of every listing, price levels per city,
and each listing against its neighbourhood.

Prices of the nested feed are in minor units, those of the flat feed are text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelake.functions.parse import parse_number
from placelake.operators.geo import within_radius
from placelake.operators.quantiles import exact_quantiles
from placelake.operators.relational import first_per_key, landing, materialize, recode
from placelake.plans.gazetteer import haversine_sql
from placelake.plans.listings import (JSON_COUNTRY, JSON_PREFIX, KIND_LABELS, XML_COUNTRY, XML_PREFIX,
                                      placed_json_rows, placed_xml_rows)
from placelake.tables import read_table

NEIGHBOURHOOD_KM = 1.0
QUARTILES = {"price_p25": 0.25, "price_median": 0.5, "price_p75": 0.75}


def _nested_price() -> F.Column:
    return (F.col("costs.price") / 100).alias("price")


def landed_prices(home: DataFrame, flat: DataFrame) -> DataFrame:
    """``feed, id, landed_on, price, currency``: one price per listing and landing of both feeds.

    If an id repeats in a landing, the newest version counts, then the highest price.
    """
    both = home.select(F.lit("home").alias("feed"), "id", "landed_on", "updated", _nested_price(),
                       F.col("costs.currency").alias("currency"))
    both = both.unionByName(flat.select(
        F.lit("flat").alias("feed"), "id", "landed_on", F.col("updated_at").alias("updated"),
        parse_number(F.col("price")).alias("price"), F.col("currency_code").alias("currency")))
    return first_per_key(both, ["feed", "id", "landed_on"],
                         [F.col("updated").desc_nulls_last(), F.col("price").desc_nulls_last(),
                          F.col("currency").asc_nulls_last()]).drop("updated")


def price_history(home: DataFrame, flat: DataFrame) -> DataFrame:
    """One row per listing and unbroken period at one price, with the price of the period before.

    A period ends when the price or currency changes, or when the listing misses
    a landing of its feed. NULL prices are equal.
    """
    prices = landed_prices(home, flat)
    # Landings are numbered within their feed; there is one row per feed and day.
    days = home.select(F.lit("home").alias("feed"), "landed_on").union(flat.select(F.lit("flat"), "landed_on")).distinct()
    days = days.withColumn("place", F.row_number().over(Window.partitionBy("feed").orderBy("landed_on")))
    listing = Window.partitionBy("feed", "id")
    by_day = listing.orderBy("landed_on")

    def before(name):
        return F.lag(name).over(by_day)

    goes_on = ((before("place") == F.col("place") - 1) & before("price").eqNullSafe(F.col("price"))
               & before("currency").eqNullSafe(F.col("currency")))
    begins = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    periods = (prices.join(days, ["feed", "landed_on"]).withColumn("begins", begins)
               .withColumn("period", F.sum("begins").over(by_day))
               .groupBy("feed", "id", "period")
               .agg(F.min("landed_on").alias("valid_from"), F.max("landed_on").alias("valid_to"),
                    F.max("price").alias("price"), F.max("currency").alias("currency")))
    return periods.select("feed", "id", "valid_from", "valid_to", "price", "currency",
                          F.lag("price").over(listing.orderBy("valid_from")).alias("previous_price"))


def current_prices(home: DataFrame, flat: DataFrame, published: DataFrame, on=None) -> DataFrame:
    """Listings of both feeds' newest landings in published cities, with kind, price and point; repeated rows once."""
    j = placed_json_rows(landing(home, on), published).select(
        "city_id", F.concat(F.lit(JSON_PREFIX), "id").alias("housing_id"), "kindLabel",
        F.col("costs.pricing").alias("period"), F.col("costs.currency").alias("currency"), _nested_price(),
        parse_number(F.col("location.coordinates.latitude")).alias("latitude"),
        parse_number(F.col("location.coordinates.longitude")).alias("longitude"))
    x = placed_xml_rows(landing(flat, on), published).select(
        "city_id", F.concat(F.lit(XML_PREFIX), "id").alias("housing_id"),
        recode(F.col("type"), KIND_LABELS).alias("kindLabel"), F.col("billing_cycle").alias("period"),
        F.col("currency_code").alias("currency"), parse_number(F.col("price")).alias("price"),
        parse_number(F.col("latitude")).alias("latitude"), parse_number(F.col("longitude")).alias("longitude"))
    return j.unionByName(x).distinct()


def city_rent_levels(prices: DataFrame) -> DataFrame:
    """Listings and price quartiles per city, kind, billing period and currency of :func:`current_prices`.

    A listing counts once, priced or not; each of its different prices counts in the quartiles.
    """
    keys = ["city_id", "kindLabel", "period", "currency"]
    listed = prices.select(*keys, "housing_id").distinct().groupBy(*keys).agg(F.count("*").alias("n_listings"))
    levels = exact_quantiles(prices.select(*keys, "housing_id", "price").distinct(), keys, "price", QUARTILES)
    return (listed.withColumn("_key", F.struct(*keys))
            .join(levels.select(F.struct(*keys).alias("_key"), *QUARTILES), "_key", "left")
            .select(*keys, "n_listings", *QUARTILES))


def neighbourhood_rents(prices: DataFrame, km: float = NEIGHBOURHOOD_KM) -> DataFrame:
    """Each priced listing against the exact median of similar listings closer than ``km``.

    Similar listings have the same kind, billing period and currency. Listings at
    one point share their neighbours, so points are joined instead of listings,
    with each price counted once per point. The median without the listing
    itself follows from the four middle prices of its point.
    """
    places = ["latitude", "longitude", "kindLabel", "period", "currency"]
    listings = first_per_key(
        prices.where(F.col("price").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()),
        ["housing_id"], [F.col(c).asc_nulls_last() for c in ["price", *places]])
    point = F.to_json(F.struct("latitude", "longitude", "kindLabel", "period", "currency"))
    listings = materialize(listings.select(
        "housing_id", "price", "latitude", "longitude", point.alias("point"),
        F.to_json(F.struct("kindLabel", "period", "currency")).alias("kind")))

    points = listings.select("point", "kind", "latitude", "longitude").distinct()
    near = within_radius(points, points.withColumnRenamed("point", "anchor"), km, "point", "anchor", same=["kind"])
    priced = listings.groupBy("point", "price").agg(F.count("*").alias("n"))
    around = near.join(priced, "point").groupBy("anchor", "price").agg(F.sum("n").alias("n"))

    through = F.sum("n").over(Window.partitionBy("anchor").orderBy("price").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("n").over(Window.partitionBy("anchor"))
    around = around.withColumn("through", through).withColumn("total", total)
    # Ranks of the two middle prices among total - 1 others, and the ranks after them.
    low, high = F.floor((F.col("total") - 2) / 2), F.floor((F.col("total") - 1) / 2)

    def at(rank, name):
        covers = (rank < F.col("through")) & (rank >= F.col("through") - F.col("n"))
        return F.max(F.when(covers, F.col("price"))).alias(name)

    middles = around.groupBy(F.col("anchor").alias("point")).agg(
        F.max("total").alias("total"), at(low, "low"), at(low + 1, "after_low"), at(high, "high"),
        at(high + 1, "after_high"))

    def without_own(name):
        """The price at a rank once the listing's own price is taken out."""
        return F.when(F.col(name) < F.col("price"), F.col(name)).otherwise(F.col(f"after_{name}"))

    median = F.when(F.col("total") > 1, (without_own("low") + without_own("high")) / 2)
    return (listings.join(middles, "point").withColumn("median_price", median)
            .select("housing_id", "price", (F.col("total") - 1).alias("n_neighbours"), "median_price",
                    F.when(F.col("median_price") != 0, F.col("price") / F.col("median_price")).alias("price_ratio")))


# Jobs over a lake folder holding the landed tables.

def price_history_job(spark: SparkSession, root: str) -> DataFrame:
    return price_history(read_table(spark, root, "home_listings"), read_table(spark, root, "flat_listings"))


def _current_prices_of(spark: SparkSession, root: str) -> DataFrame:
    return current_prices(*(read_table(spark, root, t) for t in ("home_listings", "flat_listings", "published_cities")))


def city_rent_levels_job(spark: SparkSession, root: str) -> DataFrame:
    return city_rent_levels(materialize(_current_prices_of(spark, root)))


def neighbourhood_rents_job(spark: SparkSession, root: str) -> DataFrame:
    return neighbourhood_rents(_current_prices_of(spark, root))


# SQL stating the results above, over the landed tables as views.

PRICE_HISTORY_SQL = """
WITH versions AS (
  SELECT 'home' AS feed, id, landed_on, updated, costs.price / 100 AS price, costs.currency AS currency FROM home_listings
  UNION ALL
  SELECT 'flat', id, landed_on, updated_at, TRY_CAST(price AS DOUBLE), currency_code FROM flat_listings),
days AS (SELECT feed, landed_on, row_number() OVER (PARTITION BY feed ORDER BY landed_on) AS place
         FROM (SELECT DISTINCT feed, landed_on FROM versions)),
prices AS (
  SELECT v.feed, v.id, v.landed_on, v.price, v.currency, d.place
  FROM versions v JOIN days d ON v.feed = d.feed AND v.landed_on = d.landed_on
  QUALIFY row_number() OVER (PARTITION BY v.feed, v.id, v.landed_on ORDER BY updated DESC NULLS LAST,
                             price DESC NULLS LAST, currency NULLS LAST) = 1),
islands AS (
  SELECT *, place - row_number() OVER (PARTITION BY feed, id, price, currency ORDER BY place) AS island FROM prices),
runs AS (
  SELECT feed, id, price, currency, min(landed_on) AS valid_from, max(landed_on) AS valid_to
  FROM islands GROUP BY feed, id, price, currency, island)
SELECT *, lag(price) OVER (PARTITION BY feed, id ORDER BY valid_from) AS previous_price FROM runs"""

_CURRENT_PRICES = f"""
current_prices AS (
  SELECT DISTINCT p.city_id, '{JSON_PREFIX}' || h.id AS housing_id, h.kindLabel, h.costs.pricing AS period,
         h.costs.currency AS currency, h.costs.price / 100 AS price,
         TRY_CAST(h.location.coordinates.latitude AS DOUBLE) AS latitude,
         TRY_CAST(h.location.coordinates.longitude AS DOUBLE) AS longitude
  FROM home_listings h JOIN published_cities p ON substr(h.location.postalCode, 1, 2) = p.two_digit_postal_code
  WHERE h.location.countryCode = '{JSON_COUNTRY}' AND h.landed_on = (SELECT max(landed_on) FROM home_listings)
  UNION
  SELECT p.city_id, '{XML_PREFIX}' || f.id,
         CASE WHEN f.type IN ('Rooms', 'Beds') THEN 'private room' WHEN f.type = 'Flats' THEN 'entire place' END,
         f.billing_cycle, f.currency_code, TRY_CAST(f.price AS DOUBLE), TRY_CAST(f.latitude AS DOUBLE),
         TRY_CAST(f.longitude AS DOUBLE)
  FROM flat_listings f JOIN published_cities p ON substr(f.postcode, 1, 2) = p.two_digit_postal_code
  WHERE f.country = '{XML_COUNTRY}' AND f.landed_on = (SELECT max(landed_on) FROM flat_listings))"""

CITY_RENT_LEVELS_SQL = f"""
WITH {_CURRENT_PRICES},
priced AS (SELECT DISTINCT city_id, kindLabel, period, currency, housing_id, price FROM current_prices)
SELECT city_id, kindLabel, period, currency, count(DISTINCT housing_id) AS n_listings,
       quantile_cont(price, 0.25) AS price_p25, quantile_cont(price, 0.5) AS price_median,
       quantile_cont(price, 0.75) AS price_p75
FROM priced GROUP BY ALL"""

NEIGHBOURHOOD_RENTS_SQL = f"""
WITH {_CURRENT_PRICES},
one AS (
  SELECT * FROM current_prices WHERE price IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY housing_id ORDER BY price, latitude, longitude, kindLabel NULLS LAST,
                             period NULLS LAST, currency NULLS LAST) = 1),
pairs AS (
  SELECT a.housing_id, b.price FROM one a JOIN one b
    ON a.housing_id <> b.housing_id AND a.kindLabel IS NOT DISTINCT FROM b.kindLabel
   AND a.period IS NOT DISTINCT FROM b.period AND a.currency IS NOT DISTINCT FROM b.currency
   AND abs(a.latitude - b.latitude) < 0.01
   AND {haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} < {NEIGHBOURHOOD_KM}),
medians AS (SELECT housing_id, count(*) AS n, median(price) AS median_price FROM pairs GROUP BY housing_id)
SELECT o.housing_id, o.price, coalesce(m.n, 0) AS n_neighbours, m.median_price,
       o.price / nullif(m.median_price, 0) AS price_ratio
FROM one o LEFT JOIN medians m ON o.housing_id = m.housing_id"""
