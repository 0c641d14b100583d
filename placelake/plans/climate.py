"""Climate: monthly rollups of daily, hourly and air series, profiles and tags.

Each series is first reduced to distinct rows (a map-side combined
aggregate), then aggregated with partial aggregation, so the shuffle that
groups a month carries one partial row per group and input partition. The
three monthly rollups share their group keys, so joining them reuses one
hash partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelake.functions import bands
from placelake.functions.bands import band
from placelake.functions.clock import seconds_of_day, split_hms
from placelake.operators.relational import materialize
from placelake.plans.gazetteer import CITIES_CTE as GAZETTEER_CITIES_CTE
from placelake.plans.gazetteer import gazetteer
from placelake.sinks.files import write_partitioned, write_snapshot
from placelake.tables import read_table

YEAR_MONTH = ["year", "month", "city_id", "timezone"]
POOLED = ["city_id", "month", "timezone"]


def _calendar(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("year", F.year(time_col)).withColumn("month", F.month(time_col))


def rounded_mean(col: Column, digits: int) -> Column:
    """Mean rounded half away from zero, computed on exact decimals.

    Summing doubles can turn an exact half such as 1.425 into 1.42499...;
    the decimal sum keeps it, so rounding sees the true mean.
    """
    return F.round(F.avg(col.cast("decimal(30,10)")), digits).cast("double")


def _daily_aggs():
    micros = F.timestamp_diff("MICROSECOND", F.col("sunrise"), F.col("sunset"))
    return [
        F.avg(seconds_of_day(F.col("sunrise"))).alias("_sunrise_s"),
        F.avg(seconds_of_day(F.col("sunset"))).alias("_sunset_s"),
        rounded_mean(F.col("mean_temperature_celsius"), 2).alias("avg_daily_temp_celsius"),
        rounded_mean(F.col("precipitation_hours"), 2).alias("avg_daily_precipitation_hours"),
        # One division of exact integer totals: daylight hours as a timestamp difference.
        F.round(F.sum(micros) / (F.count(micros) * F.lit(3.6e9)), 0).alias("avg_daylight_hours"),
    ]


def _clock_parts(df: DataFrame) -> DataFrame:
    rh, rm, rs = split_hms(F.col("_sunrise_s"))
    sh, sm, ss = split_hms(F.col("_sunset_s"))
    return (df.withColumn("avg_sunrise_hour", rh).withColumn("avg_sunrise_minute", rm)
            .withColumn("avg_sunrise_second", rs).withColumn("avg_sunset_hour", sh)
            .withColumn("avg_sunset_minute", sm).withColumn("avg_sunset_second", ss))


DAILY_MEASURES = ["avg_sunrise_hour", "avg_sunrise_minute", "avg_sunrise_second",
                  "avg_sunset_hour", "avg_sunset_minute", "avg_sunset_second",
                  "avg_daily_temp_celsius", "avg_daily_precipitation_hours", "avg_daylight_hours"]


def daily_stats(daily: DataFrame, keys) -> DataFrame:
    """Mean sunrise and sunset clock time, temperature, rain and daylight per group."""
    cal = _calendar(daily.distinct(), "date")
    return _clock_parts(cal.groupBy(*keys).agg(*_daily_aggs())).select(*keys, *DAILY_MEASURES)


def truncated_means(df: DataFrame, time_col: str, keys, measures: dict) -> DataFrame:
    """Means of ``measures`` (source -> output name), truncated toward zero to int."""
    cal = _calendar(df.distinct(), time_col)
    return cal.groupBy(*keys).agg(*[F.avg(src).cast("int").alias(out) for src, out in measures.items()])


HOURLY_MEASURES = {"cloud_cover_percent": "avg_cloud_cover_percent",
                   "relativehumidity_2m_percent": "avg_humidity_2m_percent"}
AIR_MEASURES = {"european_aqi": "avg_european_aqi"}


def monthly_daily_stats(daily: DataFrame) -> DataFrame:
    return daily_stats(daily, YEAR_MONTH)


def monthly_hourly_means(hourly: DataFrame) -> DataFrame:
    return truncated_means(hourly, "timestamp", YEAR_MONTH, HOURLY_MEASURES)


def monthly_air_quality(air: DataFrame) -> DataFrame:
    return truncated_means(air, "timestamp", YEAR_MONTH, AIR_MEASURES)


CLIMATE_COLUMNS = ["city_id", "month", "timezone", "avg_cloud_cover_percent",
                   "avg_humidity_2m_percent"] + DAILY_MEASURES + ["avg_european_aqi"]


def monthly_climate(cities: DataFrame, daily: DataFrame, hourly: DataFrame,
                    air: DataFrame) -> DataFrame:
    """Twelve measures per known city, calendar month and timezone, years pooled.

    A row exists only where all three series have data for the group.
    """
    d = daily_stats(daily, POOLED)
    h = truncated_means(hourly, "timestamp", POOLED, HOURLY_MEASURES)
    a = truncated_means(air, "timestamp", POOLED, AIR_MEASURES)
    joined = h.join(d, POOLED, "inner").join(a, POOLED, "inner")
    known = cities.select(F.col("geonameid").alias("city_id"))
    return joined.join(known, "city_id", "left_semi").select(*CLIMATE_COLUMNS)


PROFILE_ROUNDING = {"avg_cloud_cover_percent": 0, "avg_humidity_2m_percent": 0,
                    "avg_daily_temp_celsius": 2, "avg_daily_precipitation_hours": 2,
                    "avg_european_aqi": 0, "avg_daylight_hours": 0}


def city_climate_profile(monthly: DataFrame) -> DataFrame:
    """Unweighted mean of the monthly means per city and timezone."""
    return monthly.groupBy("city_id", "timezone").agg(*[
        rounded_mean(F.col(c), digits).alias(c)
        for c, digits in PROFILE_ROUNDING.items()])


TAG_COLUMNS = ["cloud_coverage_tag", "humidity_tag", "temp_tag", "precipitation_tag",
               "air_quality_tag", "daylight_hours_tag", "city_size_tag", "continent_tag"]


def city_tags(profile: DataFrame, cities: DataFrame) -> DataFrame:
    """Climate, size and continent tags for every city with a profile."""
    facts = cities.select(F.col("geonameid").alias("city_id"), "name", "population",
                          F.col("continent_name").alias("continent_tag"))
    df = profile.join(facts, "city_id", "inner")

    def tag(measure, scale):
        return band(F.col(measure), *scale)

    return df.select(
        "city_id", "timezone", "name", "population",
        "avg_cloud_cover_percent", tag("avg_cloud_cover_percent", bands.CLOUD_COVERAGE).alias("cloud_coverage_tag"),
        "avg_daily_precipitation_hours", tag("avg_daily_precipitation_hours", bands.PRECIPITATION).alias("precipitation_tag"),
        "avg_european_aqi", tag("avg_european_aqi", bands.AIR_QUALITY).alias("air_quality_tag"),
        "avg_humidity_2m_percent", tag("avg_humidity_2m_percent", bands.HUMIDITY).alias("humidity_tag"),
        "avg_daily_temp_celsius", tag("avg_daily_temp_celsius", bands.TEMPERATURE).alias("temp_tag"),
        "avg_daylight_hours", tag("avg_daylight_hours", bands.DAYLIGHT).alias("daylight_hours_tag"),
        tag("population", bands.CITY_SIZE).alias("city_size_tag"),
        "continent_tag")


def value_counts(df: DataFrame, columns, name_col="tag_name", value_col="tag_value",
                 count_col="num_cities") -> DataFrame:
    """Rows per value of each column, NULL counted as its own value."""
    long = df.select(*[F.col(c).cast("string") for c in columns]).unpivot(
        [], list(columns), name_col, value_col)
    return long.groupBy(name_col, value_col).agg(F.count(F.lit(1)).alias(count_col))


def city_tag_counts(tags: DataFrame) -> DataFrame:
    return value_counts(tags, TAG_COLUMNS)


def series_coverage(series: DataFrame, name: str, known_ids: DataFrame) -> DataFrame:
    """Rows, repeats, cities and cities or rows outside ``known_ids`` for one series."""
    copies = series.groupBy(*series.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_city = copies.groupBy("city_id").agg(F.sum("_n").alias("_rows"),
                                             F.count(F.lit(1)).alias("_distinct"))
    known = known_ids.select("city_id").distinct().withColumn("_known", F.lit(True))
    both = per_city.withColumn("_present", F.lit(True)).join(known, "city_id", "full")
    present = F.col("_present").isNotNull()
    is_known = F.col("_known").isNotNull()
    return both.agg(
        F.coalesce(F.sum(F.when(present, F.col("_rows"))), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(present, F.col("_rows") - F.col("_distinct"))), F.lit(0)).cast("bigint").alias("n_repeated_rows"),
        F.count(F.when(present, F.lit(1))).alias("n_cities"),
        F.count(F.when(present & is_known, F.lit(1))).alias("n_known_cities"),
        F.coalesce(F.sum(F.when(present & ~is_known, F.col("_rows"))), F.lit(0)).cast("bigint").alias("n_unknown_rows"),
        F.count(F.when(~present & is_known, F.lit(1))).alias("n_gazetteer_without"),
    ).select(F.lit(name).alias("series"), "*")


def climate_coverage(cities: DataFrame, daily: DataFrame, hourly: DataFrame, air: DataFrame) -> DataFrame:
    known = cities.select(F.col("geonameid").alias("city_id"))
    parts = [series_coverage(daily, "daily", known), series_coverage(hourly, "hourly", known),
             series_coverage(air, "air", known)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def pending_weather_work(places: DataFrame, daily: DataFrame, hourly: DataFrame,
                         air: DataFrame) -> DataFrame:
    """Per city: which series exist already, and done / partial / todo."""
    ids = places.select(F.col("geonameid").alias("city_id")).distinct()

    def present(df, flag):
        return df.select("city_id").distinct().withColumn(flag, F.lit(True))

    out = ids
    for df, flag in ((daily, "has_daily"), (hourly, "has_hourly"), (air, "has_air")):
        out = out.join(present(df, flag), "city_id", "left")
    flags = [F.coalesce(F.col(f), F.lit(False)) for f in ("has_daily", "has_hourly", "has_air")]
    n = sum(f.cast("int") for f in flags)
    return out.select("city_id", flags[0].alias("has_daily"), flags[1].alias("has_hourly"),
                      flags[2].alias("has_air"),
                      F.when(n == 3, "done").when(n == 0, "todo").otherwise("partial").alias("status"))


def zip_series(df: DataFrame, keys, arrays: dict) -> DataFrame:
    """Parallel value arrays to one row per position (``array -> output name``).

    Keys repeat on each row; a shorter array gives NULL at the missing positions.
    """
    zipped = F.arrays_zip(*[F.col(a).alias(out) for a, out in arrays.items()])
    return df.select(*keys, F.inline(zipped))


def write_monthly_climate(df: DataFrame, root: str, snapshot: str) -> None:
    """Partitioned by city, stamped with the snapshot date."""
    write_partitioned(df, root, ["city_id"], snapshot, fmt="csv")


def write_city_tags(df: DataFrame, path: str) -> None:
    """Gold header CSV."""
    write_snapshot(df, path, "csv")


# Jobs over a lake folder holding the landed tables.

def _series(spark, root):
    return (read_table(spark, root, "daily_weather"), read_table(spark, root, "hourly_weather"),
            read_table(spark, root, "air_hourly"))


def _cities(spark, root):
    return gazetteer(read_table(spark, root, "places"), read_table(spark, root, "countries"))


def monthly_daily_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_daily_stats(read_table(spark, root, "daily_weather"))


def monthly_hourly_means_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_hourly_means(read_table(spark, root, "hourly_weather"))


def monthly_air_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_air_quality(read_table(spark, root, "air_hourly"))


def monthly_climate_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_climate(_cities(spark, root), *_series(spark, root))


def city_climate_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return city_climate_profile(monthly_climate_job(spark, root))


def city_tags_job(spark: SparkSession, root: str) -> DataFrame:
    # Read by the climate join and the city facts: computed once.
    cities = materialize(_cities(spark, root))
    monthly = monthly_climate(cities, *_series(spark, root))
    return city_tags(city_climate_profile(monthly), cities)


def city_tag_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return city_tag_counts(city_tags_job(spark, root))


def climate_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return climate_coverage(materialize(_cities(spark, root)), *_series(spark, root))


def pending_weather_work_job(spark: SparkSession, root: str) -> DataFrame:
    return pending_weather_work(read_table(spark, root, "places"), *_series(spark, root))


# SQL stating the results above, over the landed tables as views.

def _daily_sql(keys: str, year: bool) -> str:
    def hms(col):
        s = f"avg(hour({col}) * 3600 + minute({col}) * 60 + second({col}))"
        return (f"CAST(floor({s} / 3600) AS BIGINT) AS avg_{col}_hour, "
                f"CAST(floor(({s} % 3600) / 60) AS BIGINT) AS avg_{col}_minute, "
                f"CAST(floor({s} % 60) AS BIGINT) AS avg_{col}_second")
    cal = "CAST(year(date) AS INT) AS year, " if year else ""
    return f"""
  SELECT {cal}CAST(month(date) AS INT) AS month, city_id, timezone,
         {hms('sunrise')}, {hms('sunset')},
         CAST(round(CAST(avg(mean_temperature_celsius) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_daily_temp_celsius,
         CAST(round(CAST(avg(precipitation_hours) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_daily_precipitation_hours,
         CAST(round(CAST(avg((epoch_us(sunset) - epoch_us(sunrise)) / 3.6e9) AS DECIMAL(38, 12)), 0) AS DOUBLE) AS avg_daylight_hours
  FROM (SELECT DISTINCT * FROM daily_weather)
  GROUP BY {keys}"""


def _trunc_sql(table: str, measures: dict, keys: str, year: bool) -> str:
    cal = "CAST(year(timestamp) AS INT) AS year, " if year else ""
    aggs = ", ".join(f"CAST(trunc(avg({src})) AS INT) AS {out}" for src, out in measures.items())
    return f"""
  SELECT {cal}CAST(month(timestamp) AS INT) AS month, city_id, timezone, {aggs}
  FROM (SELECT DISTINCT * FROM {table})
  GROUP BY {keys}"""


_BY_YEAR = "year(date), month(date), city_id, timezone"
_BY_YEAR_TS = "year(timestamp), month(timestamp), city_id, timezone"

MONTHLY_DAILY_STATS_SQL = _daily_sql(_BY_YEAR, True)
MONTHLY_HOURLY_MEANS_SQL = _trunc_sql("hourly_weather", HOURLY_MEASURES, _BY_YEAR_TS, True)
MONTHLY_AIR_QUALITY_SQL = _trunc_sql("air_hourly", AIR_MEASURES, _BY_YEAR_TS, True)


def _climate_cte() -> str:
    return GAZETTEER_CITIES_CTE + f""",
d AS ({_daily_sql('month(date), city_id, timezone', False)}),
h AS ({_trunc_sql('hourly_weather', HOURLY_MEASURES, 'month(timestamp), city_id, timezone', False)}),
a AS ({_trunc_sql('air_hourly', AIR_MEASURES, 'month(timestamp), city_id, timezone', False)}),
monthly AS (
  SELECT h.city_id, h.month, h.timezone, h.avg_cloud_cover_percent, h.avg_humidity_2m_percent,
         d.avg_sunrise_hour, d.avg_sunrise_minute, d.avg_sunrise_second,
         d.avg_sunset_hour, d.avg_sunset_minute, d.avg_sunset_second,
         d.avg_daily_temp_celsius, d.avg_daily_precipitation_hours, d.avg_daylight_hours,
         a.avg_european_aqi
  FROM h JOIN d USING (city_id, month, timezone) JOIN a USING (city_id, month, timezone)
  WHERE h.city_id IN (SELECT geonameid FROM gazetteer)),
profile AS (
  SELECT city_id, timezone,
         CAST(round(CAST(avg(avg_cloud_cover_percent) AS DECIMAL(38, 12)), 0) AS DOUBLE) AS avg_cloud_cover_percent,
         CAST(round(CAST(avg(avg_humidity_2m_percent) AS DECIMAL(38, 12)), 0) AS DOUBLE) AS avg_humidity_2m_percent,
         CAST(round(CAST(avg(avg_daily_temp_celsius) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_daily_temp_celsius,
         CAST(round(CAST(avg(avg_daily_precipitation_hours) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_daily_precipitation_hours,
         CAST(round(CAST(avg(avg_european_aqi) AS DECIMAL(38, 12)), 0) AS DOUBLE) AS avg_european_aqi,
         CAST(round(CAST(avg(avg_daylight_hours) AS DECIMAL(38, 12)), 0) AS DOUBLE) AS avg_daylight_hours
  FROM monthly GROUP BY city_id, timezone)"""


def _band_sql(col: str, scale) -> str:
    bounds, labels = scale
    whens = " ".join(f"WHEN {col} < {b} THEN '{l}'" for b, l in zip(bounds, labels))
    return f"CASE WHEN {col} IS NULL THEN NULL {whens} ELSE '{labels[-1]}' END"


def _tags_cte() -> str:
    return _climate_cte() + f""",
tags AS (
  SELECT p.city_id, p.timezone, g.name, g.population,
         p.avg_cloud_cover_percent, {_band_sql('p.avg_cloud_cover_percent', bands.CLOUD_COVERAGE)} AS cloud_coverage_tag,
         p.avg_daily_precipitation_hours, {_band_sql('p.avg_daily_precipitation_hours', bands.PRECIPITATION)} AS precipitation_tag,
         p.avg_european_aqi, {_band_sql('p.avg_european_aqi', bands.AIR_QUALITY)} AS air_quality_tag,
         p.avg_humidity_2m_percent, {_band_sql('p.avg_humidity_2m_percent', bands.HUMIDITY)} AS humidity_tag,
         p.avg_daily_temp_celsius, {_band_sql('p.avg_daily_temp_celsius', bands.TEMPERATURE)} AS temp_tag,
         p.avg_daylight_hours, {_band_sql('p.avg_daylight_hours', bands.DAYLIGHT)} AS daylight_hours_tag,
         {_band_sql('g.population', bands.CITY_SIZE)} AS city_size_tag,
         g.continent_name AS continent_tag
  FROM profile p JOIN gazetteer g ON g.geonameid = p.city_id)"""


MONTHLY_CLIMATE_SQL = "WITH" + _climate_cte() + "\nSELECT * FROM monthly"
CITY_CLIMATE_PROFILE_SQL = "WITH" + _climate_cte() + "\nSELECT * FROM profile"
CITY_TAGS_SQL = "WITH" + _tags_cte() + "\nSELECT * FROM tags"
CITY_TAG_COUNTS_SQL = "WITH" + _tags_cte() + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS tag_name, {c} AS tag_value, count(*) AS num_cities FROM tags GROUP BY {c}"
    for c in TAG_COLUMNS)


def _coverage_sql(name: str, table: str) -> str:
    return f"""
SELECT '{name}' AS series,
       (SELECT count(*) FROM {table}) AS n_rows,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeated_rows,
       (SELECT count(DISTINCT city_id) FROM {table}) AS n_cities,
       (SELECT count(DISTINCT city_id) FROM {table} WHERE city_id IN (SELECT geonameid FROM gazetteer)) AS n_known_cities,
       (SELECT count(*) FROM {table} WHERE city_id NOT IN (SELECT geonameid FROM gazetteer)) AS n_unknown_rows,
       (SELECT count(*) FROM gazetteer WHERE geonameid NOT IN (SELECT city_id FROM {table})) AS n_gazetteer_without"""


CLIMATE_COVERAGE_SQL = "WITH" + GAZETTEER_CITIES_CTE + \
    "\nUNION ALL".join(_coverage_sql(n, t) for n, t in
                       (("daily", "daily_weather"), ("hourly", "hourly_weather"), ("air", "air_hourly")))

PENDING_WEATHER_WORK_SQL = """
WITH ids AS (SELECT DISTINCT geonameid AS city_id FROM places),
flags AS (
  SELECT city_id,
         city_id IN (SELECT city_id FROM daily_weather) AS has_daily,
         city_id IN (SELECT city_id FROM hourly_weather) AS has_hourly,
         city_id IN (SELECT city_id FROM air_hourly) AS has_air
  FROM ids)
SELECT *, CASE WHEN has_daily AND has_hourly AND has_air THEN 'done'
               WHEN NOT has_daily AND NOT has_hourly AND NOT has_air THEN 'todo'
               ELSE 'partial' END AS status
FROM flags"""
