"""Community events of the focus city: one landing shaped for the site, the
change labels against the previous landing, and the next stored state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from placelake.functions.text import markup_to_html
from placelake.operators.relational import at_landing, first_per_key, landing, landing_dates
from placelake.operators.snapshot import diff_snapshot, next_state
from placelake.sinks.files import write_snapshot, write_state
from placelake.sources.files import read_csv
from placelake.tables import read_table

PARTNER = "meetup"
ID_PREFIX = "m"
# Postcode prefix of the focus city whose events the feed carries.
FOCUS_POSTCODE = "28"

EVENT_COLUMNS = ["landed_on", "feed", "event_id", "title", "description", "venue_name",
                 "venue_address", "latitude", "longitude", "event_url", "image_url",
                 "timestamp", "going_count"]

# The flat event columns of a landing file (landed_on comes from its folder).
EVENT_SCHEMA = StructType([
    StructField("feed", StringType()), StructField("event_id", StringType()),
    StructField("title", StringType()), StructField("description", StringType()),
    StructField("venue_name", StringType()), StructField("venue_address", StringType()),
    StructField("latitude", DoubleType()), StructField("longitude", DoubleType()),
    StructField("event_url", StringType()), StructField("image_url", StringType()),
    StructField("timestamp", StringType()), StructField("going_count", IntegerType()),
])


def read_event_landing(spark: SparkSession, path: str) -> DataFrame:
    """A landing's header CSV; descriptions may hold quoted newlines."""
    return read_csv(spark, path, schema=EVENT_SCHEMA, multiline=True)


def shape_events(rows: DataFrame, partner: str = PARTNER, prefix: str = ID_PREFIX) -> DataFrame:
    """Distinct rows with the prefixed id, an HTML description and the partner."""
    return (rows.select(*EVENT_COLUMNS).distinct()
            .withColumn("event_id", F.concat(F.lit(prefix), F.col("event_id")))
            .withColumn("description_html", markup_to_html(F.col("description")))
            .withColumn("partner", F.lit(partner)))


def community_events(meetups: DataFrame, on=None) -> DataFrame:
    """Both feeds of landing ``on`` (default: the newest), shaped for the site."""
    return shape_events(landing(meetups, on))


def focus_city_id(published: DataFrame, postcode: str = FOCUS_POSTCODE):
    """Scalar subquery: the published city with the focus postcode prefix."""
    return published.where(F.col("two_digit_postal_code") == postcode).select(F.min("city_id")).scalar()


def event_changes(meetups: DataFrame, published: DataFrame, on=None,
                  delete_on_empty: bool = False) -> DataFrame:
    """Insert, update or delete per event id between the previous and current landing."""
    now, before = landing_dates(meetups, on)
    stored = shape_events(at_landing(meetups, before))
    source = shape_events(at_landing(meetups, now))
    changes = diff_snapshot(stored, source, ["event_id"], delete_on_empty=delete_on_empty)
    return changes.select(focus_city_id(published).alias("city_id"), "event_id", "change")


def one_document(events: DataFrame) -> DataFrame:
    """One document per event id: the greatest going count, then the smallest JSON text."""
    return first_per_key(events, ["event_id"],
                         [F.col("going_count").desc_nulls_last(),
                          F.to_json(F.struct(*events.columns)).asc()])


def event_next_state(meetups: DataFrame, published: DataFrame, on=None,
                     delete_on_empty: bool = False) -> DataFrame:
    """Stored documents of the previous landing with the current landing applied."""
    now, before = landing_dates(meetups, on)
    stored = one_document(shape_events(at_landing(meetups, before)))
    source = one_document(shape_events(at_landing(meetups, now)))
    changes = diff_snapshot(stored, source, ["event_id"], delete_on_empty=delete_on_empty)
    return next_state(stored, source, changes, ["event_id"])


def write_event_snapshot(events: DataFrame, path: str) -> None:
    """One header CSV snapshot with doubled-quote escaping."""
    write_snapshot(events, path, "csv")


def write_event_state(state: DataFrame, changes: DataFrame, root: str) -> str:
    """Write the next state and, beside it, the change table that produced it."""
    path = write_state(state, f"{root}/state")
    changes.write.mode("overwrite").parquet(path.replace("/state/", "/changes/"))
    return path


# Jobs over a lake folder holding the landed tables.

def community_events_job(spark: SparkSession, root: str) -> DataFrame:
    return community_events(read_table(spark, root, "meetups"))


def event_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return event_changes(read_table(spark, root, "meetups"), read_table(spark, root, "published_cities"))


def event_next_state_job(spark: SparkSession, root: str) -> DataFrame:
    return event_next_state(read_table(spark, root, "meetups"), read_table(spark, root, "published_cities"))


# SQL stating the results above, over the landed tables as views.

_SHAPE = """
  SELECT DISTINCT landed_on, feed, 'm' || event_id AS event_id, title, description, venue_name,
         venue_address, latitude, longitude, event_url, image_url, timestamp, going_count,
         regexp_replace(replace(description, chr(10), '<br/>'), '\\*\\*(.*?)\\*\\*', '<b>\\1</b>', 'g') AS description_html,
         'meetup' AS partner
  FROM meetups WHERE landed_on = {day}"""

_D = "(SELECT max(landed_on) FROM meetups)"
_P = f"(SELECT max(landed_on) FROM meetups WHERE landed_on < {_D})"

COMMUNITY_EVENTS_SQL = _SHAPE.format(day=_D)

EVENT_CHANGES_SQL = f"""
WITH stored AS (SELECT DISTINCT event_id FROM ({_SHAPE.format(day=_P)})),
source AS (SELECT DISTINCT event_id FROM ({_SHAPE.format(day=_D)})),
city AS (SELECT min(city_id) AS city_id FROM published_cities WHERE two_digit_postal_code = '28')
SELECT (SELECT city_id FROM city) AS city_id, coalesce(s.event_id, o.event_id) AS event_id,
       CASE WHEN s.event_id IS NOT NULL AND o.event_id IS NOT NULL THEN 'update'
            WHEN s.event_id IS NOT NULL THEN 'insert' ELSE 'delete' END AS change
FROM source s FULL OUTER JOIN stored o ON s.event_id = o.event_id"""


# Event records as JSON lines: bad lines are reported, never fatal.

def event_line_schema():
    from pyspark.sql.types import DateType
    return StructType([StructField("landed_on", DateType())] + list(EVENT_SCHEMA.fields))


def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: the 13 columns, ``line_ok`` and ``raw`` for a bad line."""
    from placelake.sources.files import read_json_lines
    return read_json_lines(spark, path, event_line_schema())


def malformed_lines(lines: DataFrame) -> DataFrame:
    """One row: the number of lines that did not parse."""
    return lines.agg(F.count(F.when(~F.col("line_ok"), 1)).alias("n_malformed_lines"))
