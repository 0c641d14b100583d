"""What is on per published city and day: ticketed and community events together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelake.operators.ranges import joined_ranges, per_day
from placelake.plans import tickets
from placelake.plans.events import FOCUS_POSTCODE, community_events, focus_city_id
from placelake.tables import read_table


def city_event_calendar(ticketed: DataFrame, community: DataFrame, published: DataFrame) -> DataFrame:
    """Events and the lowest ticket price per city and day with at least one event.

    A ticketed event runs from its start to its end, or on its start alone; if its
    rows overlap, it counts once a day, at the lowest price. Community events take
    place in the focus city on the date that their timestamp begins with.
    """
    runs = (ticketed.where(F.col("city_id").isNotNull() & F.col("start_date").isNotNull())
            .select("city_id", "event_id", "start_date", F.coalesce("end_date", "start_date").alias("end_date"),
                    F.col("minimum_price").alias("lowest_price")))
    counted = joined_ranges(runs, ["city_id", "event_id"], "start_date", "end_date").select(
        "city_id", "start_date", "end_date", F.lit(1).cast("bigint").alias("n_ticketed"),
        F.lit(None).cast("double").alias("lowest_price"))
    priced = runs.where(F.col("lowest_price").isNotNull()).select(
        "city_id", "start_date", "end_date", F.lit(0).cast("bigint").alias("n_ticketed"), "lowest_price")
    on_sale = per_day(counted.union(priced), ["city_id"], "start_date", "end_date",
                      {"n_ticketed": F.sum, "lowest_price": F.min}, "event_date")

    written = F.regexp_extract("timestamp", r"^(\d{4}-\d{2}-\d{2})", 1)
    meetings = (community.select(focus_city_id(published).alias("city_id"), written.try_cast("date").alias("event_date"),
                                 "event_id")
                .where(F.col("city_id").isNotNull() & F.col("event_date").isNotNull()).distinct()
                .groupBy("city_id", "event_date").agg(F.count("event_id").alias("n_community")))
    return on_sale.join(meetings, ["city_id", "event_date"], "full").select(
        "city_id", "event_date", F.coalesce("n_ticketed", F.lit(0)).alias("n_ticketed"),
        F.coalesce("n_community", F.lit(0)).alias("n_community"), "lowest_price")


def city_event_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    published = read_table(spark, root, "published_cities")
    return city_event_calendar(tickets.ticketed_events(read_table(spark, root, "ticket_catalog"), published),
                               community_events(read_table(spark, root, "meetups")), published)


# The same calendar with a row per event and day.
CITY_EVENT_CALENDAR_SQL = f"""
WITH ticketed AS ({tickets.TICKETED_EVENTS_SQL}),
days AS (
  SELECT city_id, event_id, minimum_price,
         unnest(range(start_date::TIMESTAMP, coalesce(end_date, start_date)::TIMESTAMP + INTERVAL 1 DAY,
                      INTERVAL 1 DAY))::DATE AS event_date
  FROM ticketed WHERE city_id IS NOT NULL AND start_date IS NOT NULL),
tickets AS (
  SELECT city_id, event_date, count(DISTINCT event_id) AS n_ticketed, min(minimum_price) AS lowest_price
  FROM days GROUP BY ALL),
meetings AS (
  SELECT (SELECT min(city_id) FROM published_cities WHERE two_digit_postal_code = '{FOCUS_POSTCODE}') AS city_id,
         TRY_CAST(regexp_extract(timestamp, '^\\d{{4}}-\\d{{2}}-\\d{{2}}') AS DATE) AS event_date,
         count(DISTINCT event_id) AS n_community
  FROM meetups WHERE landed_on = (SELECT max(landed_on) FROM meetups) GROUP BY ALL)
SELECT coalesce(t.city_id, m.city_id) AS city_id, coalesce(t.event_date, m.event_date) AS event_date,
       coalesce(n_ticketed, 0) AS n_ticketed, coalesce(n_community, 0) AS n_community, lowest_price
FROM tickets t FULL JOIN (SELECT * FROM meetings WHERE city_id IS NOT NULL AND event_date IS NOT NULL) m
  ON t.city_id = m.city_id AND t.event_date = m.event_date"""
