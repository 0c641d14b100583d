"""Ticketed events: the partner catalog cleaned, placed in published cities,
mapped to site categories and given sectioned descriptions.

City names in the catalog are spelled without accents, with hyphens, or as
an island name. They are rewritten, folded and matched to the folded names of
the published cities; events that match nothing stay, with a NULL city, and
are reported so the aliases can be fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from placelake.functions.clock import parse_date
from placelake.functions.geo import parse_point
from placelake.functions.text import (EMOJI_RUN, SECTION_HEADINGS, apply_aliases, break_sections,
                                      fold_ascii, trim_unicode)
from placelake.operators.incremental import transformed
from placelake.operators.relational import first_per_key, materialize
from placelake.sinks.files import write_snapshot
from placelake.sources.files import read_csv
from placelake.tables import read_table

FOCUS_COUNTRY = "Spain"
PARTNER = "tickets"

# Whole-value rewrites of island names to the city that hosts their events.
CITY_ALIASES = (("^Tenerife$", "Santa Cruz de Tenerife"), ("^Majorca$", "Palma"))

# Source tag to site category.
DEFAULT_TAXONOMY = {
    "Concerts": "Music", "Candlelight": "Music", "Theatre": "Culture",
    "Exhibitions": "Culture", "Comedy": "Culture", "Food & Drink": "Gastronomy",
    "Wine tasting": "Gastronomy", "Tours": "Outdoors", "Outdoor": "Outdoors",
}

# The 25 columns of the partner's catalog file.
CATALOG_SCHEMA = StructType([
    StructField("country", StringType()), StructField("state", StringType()),
    StructField("city", StringType()), StructField("venue", StringType()),
    StructField("location", StringType()), StructField("coordinates", StringType()),
    StructField("event_id", LongType()), StructField("plan_name_es", StringType()),
    StructField("affiliate_url", StringType()), StructField("plan_url", StringType()),
    StructField("description", StringType()), StructField("plan_rating", IntegerType()),
    StructField("start_date", StringType()), StructField("end_date", StringType()),
    StructField("sessions", StringType()), StructField("remaining_days", IntegerType()),
    StructField("minimum_price", DoubleType()), StructField("currency", StringType()),
    StructField("ticket_prices", StringType()), StructField("availability_of_tickets", StringType()),
    StructField("category", StringType()), StructField("subcategory", StringType()),
    StructField("additional_notes", StringType()), StructField("photo_1", StringType()),
    StructField("photo_2", StringType()),
])


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The partner's header CSV with its declared schema and doubled quotes."""
    return read_csv(spark, path, schema=CATALOG_SCHEMA, multiline=True)


def clean_city(col, aliases=CITY_ALIASES):
    """Hyphens to slashes, ASCII-folded, then whole-value aliases applied."""
    return apply_aliases(fold_ascii(F.regexp_replace(col, "-", "/")), aliases)


def published_by_folded_name(published: DataFrame) -> DataFrame:
    """One published city per folded name (the smallest id)."""
    return (published.select(fold_ascii(F.col("city_name")).alias("clean_city"), "city_id")
            .groupBy("clean_city").agg(F.min("city_id").alias("city_id")))


def focus_rows(catalog: DataFrame, country: str = FOCUS_COUNTRY) -> DataFrame:
    return catalog.where(F.col("country") == country)


def city_match(catalog: DataFrame, published: DataFrame, country: str = FOCUS_COUNTRY) -> DataFrame:
    """Distinct focus-country rows with clean city, city id, dates and coordinates."""
    rows = focus_rows(catalog, country).distinct().withColumn("clean_city", clean_city(F.col("city")))
    lat, lon = parse_point(F.col("coordinates"))
    return (rows.join(published_by_folded_name(published), "clean_city", "left")
            .withColumn("start_date", parse_date(F.col("start_date")))
            .withColumn("end_date", parse_date(F.col("end_date")))
            .withColumn("latitude", lat).withColumn("longitude", lon))


def ticket_city_match(catalog: DataFrame, published: DataFrame) -> DataFrame:
    return city_match(catalog, published).select(
        "event_id", "city", "clean_city", "city_id", "start_date", "end_date", "latitude", "longitude")


def ticket_unmatched_cities(catalog: DataFrame, published: DataFrame) -> DataFrame:
    """Focus-country events whose clean city matched no published city."""
    return (city_match(catalog, published).where(F.col("city_id").isNull())
            .select("event_id", "city", "clean_city", "plan_name_es").distinct())


def tags(col):
    """Comma list to trimmed, non-empty tags; NULL gives none."""
    parts = F.transform(F.split(F.coalesce(col, F.lit("")), ","), lambda t: trim_unicode(t))
    return F.filter(parts, lambda t: F.length(t) > 0)


def ticket_taxonomy(catalog: DataFrame, mapping: dict | None = None,
                    country: str = FOCUS_COUNTRY, default: str = "Other") -> DataFrame:
    """Per event: sorted distinct source tags and the site categories they map to.

    The mapping is a parameter of bounded size, joined as a small table.
    """
    mapping = DEFAULT_TAXONOMY if mapping is None else mapping
    spark = catalog.sparkSession
    lookup = spark.createDataFrame(list(mapping.items()), "tag string, site_tag string")
    exploded = (focus_rows(catalog, country).select("event_id", F.explode_outer(tags(F.col("subcategory"))).alias("tag")))
    mapped = exploded.join(F.broadcast(lookup), "tag", "left")
    per_event = mapped.groupBy("event_id").agg(
        F.array_sort(F.collect_set("tag")).alias("_tags"),
        F.array_sort(F.collect_set("site_tag")).alias("_site"))
    return per_event.select(
        "event_id", F.array_join("_tags", ",").alias("subcategories"),
        F.when(F.size("_site") > 0, F.array_join("_site", ",")).otherwise(F.lit(default))
        .alias("site_subcategories"))


def ticket_description_sections(catalog: DataFrame) -> DataFrame:
    """Sectioned Spanish description per distinct (event_id, description)."""
    rows = catalog.where(F.col("description").isNotNull()).select("event_id", "description").distinct()
    return rows.withColumn("description_es", break_sections(F.col("description")))


def ticket_subcategories(catalog: DataFrame) -> DataFrame:
    """Distinct trimmed subcategory tokens over the whole catalog."""
    return catalog.select(F.explode(tags(F.col("subcategory"))).alias("subcategory")).distinct()


def ticket_duplicate_ids(catalog: DataFrame) -> DataFrame:
    """Event ids in more than one row, with their rows and distinct versions."""
    versions = catalog.groupBy(*catalog.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("event_id").agg(F.sum("_n").alias("n_rows"),
                                             F.count(F.lit(1)).alias("n_distinct_rows"))
            .where(F.col("n_rows") > 1))


PASS_THROUGH = ["venue", "location", "plan_name_es", "affiliate_url", "plan_url"]


def ticketed_events(catalog: DataFrame, published: DataFrame, partner: str = PARTNER,
                    mapping: dict | None = None) -> DataFrame:
    """The cleaned focus-country catalog, one row per distinct catalog row."""
    rows = city_match(catalog, published)
    taxonomy = ticket_taxonomy(catalog, mapping)
    out = rows.join(taxonomy, "event_id", "left")
    return out.select(
        F.concat(F.lit("f"), F.col("event_id").cast("string")).alias("event_id"),
        F.lit(partner).alias("partner"), "city_id", "venue", "location", "latitude", "longitude",
        "plan_name_es", "affiliate_url", "plan_url",
        break_sections(F.col("description")).alias("description_es"),
        "plan_rating", "start_date", "end_date", "sessions", "remaining_days", "minimum_price",
        "currency", "ticket_prices", "availability_of_tickets", "category", "subcategories",
        "site_subcategories", "additional_notes", "photo_1", "photo_2")


def write_vocabulary(vocab: DataFrame, path: str) -> None:
    """The subcategory vocabulary as one header CSV sorted ascending (small by nature)."""
    write_snapshot(vocab.orderBy("subcategory"), path, "csv", single_file=True)


# Jobs over a lake folder holding the landed tables.

def _inputs(spark, root):
    return read_table(spark, root, "ticket_catalog"), read_table(spark, root, "published_cities")


def ticket_city_match_job(spark: SparkSession, root: str) -> DataFrame:
    return ticket_city_match(*_inputs(spark, root))


def ticket_unmatched_cities_job(spark: SparkSession, root: str) -> DataFrame:
    return ticket_unmatched_cities(*_inputs(spark, root))


def ticket_taxonomy_job(spark: SparkSession, root: str) -> DataFrame:
    return ticket_taxonomy(read_table(spark, root, "ticket_catalog"))


def ticket_description_sections_job(spark: SparkSession, root: str) -> DataFrame:
    return ticket_description_sections(read_table(spark, root, "ticket_catalog"))


def ticket_subcategories_job(spark: SparkSession, root: str) -> DataFrame:
    return ticket_subcategories(read_table(spark, root, "ticket_catalog"))


def ticket_duplicate_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return ticket_duplicate_ids(read_table(spark, root, "ticket_catalog"))


def ticketed_events_job(spark: SparkSession, root: str) -> DataFrame:
    return ticketed_events(*_inputs(spark, root))


# SQL stating the results above, over the landed tables as views.

def _sql_parts():
    from placelake.plans.costs import fold_sql
    nl = "chr(10)"
    heads = "|".join(h.replace("\n", "\\n").replace("\U0001F4AC", "\\x{1F4AC}") for h in SECTION_HEADINGS)
    sections = (f"regexp_replace(regexp_replace(description, '{heads}', {nl} || {nl} || '\\0' || {nl}, 'g'), "
                f"'{EMOJI_CLASS}', {nl} || '\\0', 'g')")
    mapping = ", ".join(f"('{k}', '{v}')" for k, v in DEFAULT_TAXONOMY.items())
    cte = f"""
rows AS (SELECT DISTINCT * FROM ticket_catalog WHERE country = '{FOCUS_COUNTRY}'),
pub AS (SELECT {fold_sql('city_name')} AS clean_city, min(city_id) AS city_id FROM published_cities GROUP BY 1),
folded AS (SELECT *, {fold_sql("replace(city, '-', '/')")} AS f FROM rows),
cleaned AS (
  SELECT * EXCLUDE (f), CASE WHEN f = 'Tenerife' THEN 'Santa Cruz de Tenerife'
                             WHEN f = 'Majorca' THEN 'Palma' ELSE f END AS clean_city
  FROM folded),
matched AS (
  SELECT c.*, p.city_id,
         CAST(try_strptime(c.start_date, '%m/%d/%Y') AS DATE) AS start_d,
         CAST(try_strptime(c.end_date, '%m/%d/%Y') AS DATE) AS end_d,
         TRY_CAST(split_part(regexp_replace(coordinates, '[()]', '', 'g'), ';', 1) AS DOUBLE) AS latitude,
         TRY_CAST(split_part(regexp_replace(coordinates, '[()]', '', 'g'), ';', 2) AS DOUBLE) AS longitude
  FROM cleaned c LEFT JOIN pub p ON c.clean_city = p.clean_city),
taxonomy_map(tag, site_tag) AS (VALUES {mapping}),
event_ids AS (SELECT DISTINCT event_id FROM ticket_catalog WHERE country = '{FOCUS_COUNTRY}'),
event_tags AS (
  SELECT event_id, tag FROM (
    SELECT event_id, regexp_replace(unnest(string_split(subcategory, ',')), '^\\s+|\\s+$', '', 'g') AS tag
    FROM ticket_catalog WHERE country = '{FOCUS_COUNTRY}' AND subcategory IS NOT NULL)
  WHERE length(tag) > 0),
taxonomy AS (
  SELECT e.event_id,
         coalesce(string_agg(DISTINCT t.tag, ',' ORDER BY t.tag), '') AS subcategories,
         coalesce(string_agg(DISTINCT m.site_tag, ',' ORDER BY m.site_tag), 'Other') AS site_subcategories
  FROM event_ids e LEFT JOIN event_tags t ON e.event_id = t.event_id
  LEFT JOIN taxonomy_map m ON t.tag = m.tag
  GROUP BY e.event_id)"""
    return cte, sections


EMOJI_CLASS = EMOJI_RUN
_CTE, _SECTIONS = _sql_parts()

TICKET_CITY_MATCH_SQL = "WITH" + _CTE + """
SELECT event_id, city, clean_city, city_id, start_d AS start_date, end_d AS end_date, latitude, longitude
FROM matched"""

TICKET_UNMATCHED_CITIES_SQL = "WITH" + _CTE + """
SELECT DISTINCT event_id, city, clean_city, plan_name_es FROM matched WHERE city_id IS NULL"""

TICKET_TAXONOMY_SQL = "WITH" + _CTE + "\nSELECT * FROM taxonomy"

TICKET_DESCRIPTION_SECTIONS_SQL = f"""
SELECT event_id, description, {_SECTIONS} AS description_es
FROM (SELECT DISTINCT event_id, description FROM ticket_catalog WHERE description IS NOT NULL)"""

TICKET_SUBCATEGORIES_SQL = """
SELECT DISTINCT tag AS subcategory FROM (
  SELECT regexp_replace(unnest(string_split(subcategory, ',')), '^\\s+|\\s+$', '', 'g') AS tag
  FROM ticket_catalog WHERE subcategory IS NOT NULL)
WHERE length(tag) > 0"""

TICKET_DUPLICATE_IDS_SQL = """
WITH versions AS (SELECT *, count(*) AS n FROM ticket_catalog GROUP BY ALL)
SELECT event_id, sum(n) AS n_rows, count(*) AS n_distinct_rows
FROM versions GROUP BY event_id HAVING sum(n) > 1"""

TICKETED_EVENTS_SQL = "WITH" + _CTE + f"""
SELECT 'f' || CAST(m.event_id AS VARCHAR) AS event_id, '{PARTNER}' AS partner, m.city_id, m.venue,
       m.location, m.latitude, m.longitude, m.plan_name_es, m.affiliate_url, m.plan_url,
       {_SECTIONS.replace('description', 'm.description')} AS description_es,
       m.plan_rating, m.start_d AS start_date, m.end_d AS end_date, m.sessions, m.remaining_days,
       m.minimum_price, m.currency, m.ticket_prices, m.availability_of_tickets, m.category,
       t.subcategories, t.site_subcategories, m.additional_notes, m.photo_1, m.photo_2
FROM matched m LEFT JOIN taxonomy t ON m.event_id = t.event_id"""


TRANSLATED_FIELDS = {"plan_name_es": "plan_name_en", "description": "description_en"}


def ticket_translations(catalog: DataFrame, published: DataFrame, cache_root: str,
                        translate=None) -> DataFrame:
    """English name and description per ticketed event, translating only uncached texts.

    The cache is keyed by content: edited text is translated again, and an event
    with several texts gives one row for each. ``translate`` maps a pandas frame
    (content, plan_name_es, description) to (content, plan_name_en,
    description_en); without one, text passes through. A failed translation
    gives NULLs and is tried again in the next run.
    """
    from placelake.operators.incremental import content_key, enrich_incrementally, pass_through
    rows = (city_match(catalog, published).select("event_id", *TRANSLATED_FIELDS).distinct()
            .withColumn("content", content_key(*TRANSLATED_FIELDS)))
    cache = enrich_incrementally(catalog.sparkSession, rows, "content", list(TRANSLATED_FIELDS),
                                 list(TRANSLATED_FIELDS.values()),
                                 translate or pass_through(TRANSLATED_FIELDS), cache_root)
    return rows.join(cache, "content", "left").select(
        F.concat(F.lit("f"), F.col("event_id").cast("string")).alias("event_id"), *TRANSLATED_FIELDS.values())


def ticket_translations_job(spark: SparkSession, root: str) -> DataFrame:
    from placelake.session import run_folder
    return ticket_translations(*_inputs(spark, root), cache_root=run_folder(spark, "translation_cache"))


ENGLISH = ["plan_name_en", "description_en"]


def bilingual_events(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Each row of :func:`ticketed_events` with its stored English texts, and whether it has them.

    ``stored`` has ``event_id`` (the catalog's), ``plan_name_en, description_en``.
    A missing text is a failed attempt, unless the event has no description. Of
    several translations the smallest counts.
    """
    texts = F.struct("plan_name_en", F.col("description_en").isNull().alias("short"), "description_en")
    best = (stored.where(F.col("plan_name_en").isNotNull()).groupBy(F.concat(F.lit("f"), "event_id").alias("_event"))
            .agg(F.min(texts).alias("_any"), F.min(F.when(F.col("description_en").isNotNull(), texts)).alias("_full")))
    found = F.when(F.col("description_es").isNull(), F.col("_any")).otherwise(F.col("_full"))
    return (events.join(best, F.col("event_id") == F.col("_event"), "left").withColumn("_found", found)
            .select("event_id", "city_id", "plan_name_es", "description_es", *[f"_found.{c}" for c in ENGLISH],
                    F.col("_found").isNotNull().alias("translated")))


def translate_missing(events: DataFrame, store: str, translate) -> DataFrame:
    """:func:`bilingual_events` after the events without a translation went through ``translate``.

    ``store`` is a Parquet folder that outlives the run; it is made if there is
    none. ``translate`` maps a pandas frame of ``event_id, plan_name_es,
    description_es`` to ``event_id, plan_name_en, description_en``. Its results
    are added to the store, but no failures, so those are tried again next time.
    """
    spark = events.sparkSession
    schema = "event_id bigint, plan_name_en string, description_en string"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(store)
    events = materialize(events)
    missing = bilingual_events(events, spark.read.schema(schema).parquet(store)).where(~F.col("translated")).select(
        F.substring("event_id", 2, 64).cast("bigint").alias("event_id"), "plan_name_es", "description_es")
    # An event with several texts is sent once, with a description if it has one.
    todo = first_per_key(missing, ["event_id"],
                         [F.col("description_es").asc_nulls_last(), F.col("plan_name_es").asc_nulls_last()])
    done = transformed(todo, "event_id", ["plan_name_es", "description_es"], ENGLISH, translate)
    done.where(F.col("plan_name_en").isNotNull()).write.mode("append").parquet(store)
    return bilingual_events(events, spark.read.schema(schema).parquet(store))


def bilingual_events_job(spark: SparkSession, root: str) -> DataFrame:
    return bilingual_events(ticketed_events(*_inputs(spark, root)), read_table(spark, root, "stored_translations"))


BILINGUAL_EVENTS_SQL = f"""
WITH events AS (SELECT row_number() OVER () AS row, * FROM ({TICKETED_EVENTS_SQL})),
ranked AS (
  SELECT e.*, s.plan_name_en, s.description_en,
         row_number() OVER (PARTITION BY e.row ORDER BY s.plan_name_en NULLS LAST, s.description_en NULLS LAST) AS place
  FROM events e LEFT JOIN stored_translations s
    ON e.event_id = 'f' || s.event_id AND s.plan_name_en IS NOT NULL
   AND (e.description_es IS NULL OR s.description_en IS NOT NULL))
SELECT event_id, city_id, plan_name_es, description_es, plan_name_en, description_en,
       plan_name_en IS NOT NULL AS translated
FROM ranked WHERE place = 1"""
