"""Payload extraction: scraped table rows, API responses and nested records to tables.

Inputs are tables of payloads already fetched (HTML hits, JSON texts).
Everything here is a Spark expression over those tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from placelake.functions.parse import parse_number, split_place
from placelake.functions.text import slugify, trim_unicode
from placelake.operators.matching import resolve_country

COST_INDICES = ["cost_of_living_index", "rent_index", "cost_of_living_plus_rent_index",
                "groceries_index", "restaurant_price_index", "local_purchasing_power_index"]


def _cell(i: int) -> Column:
    return F.get(F.col("cells"), i)


def _place_columns(level: str):
    if level == "city":
        city, country = split_place(_cell(1))
        return [city.alias("city_name"), country.alias("country_name")]
    return [trim_unicode(_cell(1)).alias("country_name")]


def cost_rankings(rows: DataFrame, countries: DataFrame, level: str = "city") -> DataFrame:
    """Ranking table rows: cell 1 is the place, cells 2-7 the six cost indices."""
    body = rows.where(F.size("cells") >= 8)
    out = body.select(*_place_columns(level),
                      *[parse_number(_cell(2 + i)).alias(name) for i, name in enumerate(COST_INDICES)])
    out = out.withColumn("country_code", F.lit(None).cast("string"))
    out = resolve_country(out, countries, out_col="_code").withColumn("country_code", F.col("_code")).drop("_code")
    lead = ["city_name"] if level == "city" else []
    return out.select(*lead, "country_name", "country_code", *COST_INDICES)


def item_prices(rows: DataFrame, countries: DataFrame, item_id: Column, level: str = "city") -> DataFrame:
    """Per-item price table rows: cell 1 the place, cell 2 the cost; the page gives the item id."""
    body = rows.where(F.size("cells") >= 3)
    out = body.select(item_id.alias("item_id"), *_place_columns(level),
                      parse_number(_cell(2)).alias("cost"),
                      F.lit(None).cast("string").alias("country_code"))
    out = resolve_country(out, countries, out_col="_code").withColumn("country_code", F.col("_code")).drop("_code")
    lead = ["city_name"] if level == "city" else []
    return out.select("item_id", *lead, "country_name", "country_code", "cost")


def item_catalog(options: DataFrame) -> DataFrame:
    """From item picker options: id, name, slug, category and subcategory parts.

    The category is the text before the first ``:``; subcategories come from
    the second ``:`` segment, split on commas and parentheses, trimmed, with
    blanks dropped.
    """
    name = F.col("text")
    parts = F.split(name, ":")
    second = F.coalesce(F.get(parts, 1), F.lit(""))
    subs = F.filter(F.transform(F.split(second, r"[,()]"), lambda s: trim_unicode(s)),
                    lambda s: F.length(s) > 0)
    return options.select(F.col("attrs")["value"].try_cast("int").alias("id"), name.alias("name"),
                          slugify(name).alias("slug"), trim_unicode(F.get(parts, 0)).alias("category"),
                          subs.alias("subcategories"))


def indicator_table(rows: DataFrame, exclude=("euro", "micronesia"), keep: list[str] = ()) -> DataFrame:
    """Scraped indicator rows: country, last, previous, reference, unit, and the columns ``keep``.

    A cell's text is that of its first link, if it has one. Names that contain an
    excluded word in any case are left out.
    """
    names = ["country_name", "last", "previous", "reference", "unit"]
    out = rows.where(F.size("cells") > 0).select(
        *[trim_unicode(F.coalesce(F.get("cell_links", F.lit(i)), _cell(i))).alias(n) for i, n in enumerate(names)], *keep)
    for word in exclude:
        out = out.where(~F.coalesce(F.lower("country_name").contains(word), F.lit(False)))
    return out


NO_DATA = "No data found"


def unnest_responses(payloads: DataFrame, text_col: str, record_schema: StructType,
                     data_key: str = "data") -> tuple[DataFrame, DataFrame]:
    """Records of all paged responses, and the responses that failed.

    A page holds a list of records or a lone record under ``data_key``; a
    "No data found" message gives no records and no reject.
    """
    as_list = F.from_json(F.col(text_col), StructType().add(data_key, ArrayType(record_schema)))
    as_one = F.from_json(F.col(text_col), StructType().add(data_key, record_schema))
    p = payloads.withColumn("_list", as_list[data_key]).withColumn("_one", as_one[data_key])
    is_list = F.col(text_col).rlike(rf'"{data_key}"\s*:\s*\[')
    no_data = F.col(text_col).contains(NO_DATA)
    records_arr = F.when(is_list, F.col("_list")).when(F.col("_one").isNotNull() & ~no_data,
                                                       F.array(F.col("_one")))
    keyed = p.withColumn("_records", records_arr)
    records = keyed.select(F.inline(F.coalesce(F.col("_records"), F.array().cast(ArrayType(record_schema)))))
    rejects = keyed.where(F.col("_records").isNull() & ~no_data).drop("_list", "_one", "_records")
    return records, rejects


def keyed_series(payloads: DataFrame, text_col: str, codes: dict) -> DataFrame:
    """``{"values": {CODE: {country: {year: value}}}}`` to (indicator, country_code, values)."""
    schema = "struct<values: map<string, map<string, map<string, double>>>>"
    by_code = payloads.select(F.explode(F.from_json(F.col(text_col), schema)["values"]).alias("code", "countries"))
    names = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    return by_code.select(names[F.col("code")].alias("indicator"),
                          F.explode("countries").alias("country_code", "values"))


def _struct_arrays(df: DataFrame, keep: set, sep: str):
    """Flattened names and expressions of the arrays of structs outside other arrays."""
    fields = [(F.col(f"`{f.name}`"), f.name, f.name, f.dataType) for f in df.schema.fields]
    while fields:
        expr, name, leaf, dtype = fields.pop()
        if leaf in keep:
            continue
        if isinstance(dtype, StructType):
            fields += [(expr[f.name], f"{name}{sep}{f.name}", f.name, f.dataType) for f in dtype.fields]
        elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
            yield name, expr


def flatten(df: DataFrame, keep=(), sep: str = "_", index_arrays: bool = False,
            array_widths: dict | None = None) -> DataFrame:
    """Nested struct fields to ``a_b`` columns, one ``select`` over the schema.

    Fields named in ``keep`` stay nested at any depth. With ``index_arrays``,
    arrays of structs expand to ``a_0_b`` columns up to the width given per
    array in ``array_widths``. One job finds the widths that are not given from
    the longest array, so no element is lost; arrays inside arrays stay whole.
    """
    keep, widths = set(keep), dict(array_widths or {})
    if index_arrays:
        unknown = {name: expr for name, expr in _struct_arrays(df, keep, sep) if name not in widths}
        if unknown:
            longest = df.agg(*[F.max(F.size(expr)).alias(str(i)) for i, expr in enumerate(unknown.values())]).first()
            widths |= {name: max(size or 0, 1) for name, size in zip(unknown, longest)}
    cols = []

    def walk(expr: Column, name: str, dtype: DataType, leaf_name: str):
        if leaf_name in keep:
            cols.append(expr.alias(name))
        elif isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(expr[f.name], f"{name}{sep}{f.name}" if name else f.name, f.dataType, f.name)
        elif name in widths and isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
            for i in range(widths[name]):
                walk(F.get(expr, i), f"{name}{sep}{i}", dtype.elementType, leaf_name)
        else:
            cols.append(expr.alias(name))

    for f in df.schema.fields:
        walk(F.col(f"`{f.name}`"), f.name, f.dataType, f.name)
    return df.select(*cols)


GRAPHQL_NODE = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("id", "string"), ("title", "string"), ("description", "string"),
        ("venue", {"type": "struct", "fields": [
            {"name": "name", "type": "string", "nullable": True, "metadata": {}},
            {"name": "address", "type": "string", "nullable": True, "metadata": {}},
            {"name": "lat", "type": "double", "nullable": True, "metadata": {}},
            {"name": "lng", "type": "double", "nullable": True, "metadata": {}}]}),
        ("eventUrl", "string"), ("imageUrl", "string"), ("dateTime", "string"),
        ("going", "integer")]]})


def graphql_events(payloads: DataFrame, text_col: str, group_key: str = "groupByUrlname") -> DataFrame:
    """Past and upcoming ``edges[].node`` of graph-query responses to eleven flat columns."""
    edges = ArrayType(StructType().add("node", GRAPHQL_NODE))
    conn = StructType().add("edges", edges)
    group = StructType().add("upcomingEvents", conn).add("pastEvents", conn)
    schema = StructType().add("data", StructType().add(group_key, group))
    g = payloads.select(F.from_json(F.col(text_col), schema)["data"][group_key].alias("g"))
    both = g.select(F.explode(F.array(
        F.struct(F.lit("upcoming").alias("feed"), F.col("g.upcomingEvents.edges").alias("edges")),
        F.struct(F.lit("past").alias("feed"), F.col("g.pastEvents.edges").alias("edges")))).alias("s"))
    nodes = both.select("s.feed", F.explode_outer("s.edges").alias("e")).where(F.col("e").isNotNull())
    n = F.col("e.node")
    return nodes.select("feed", n["id"].alias("event_id"), n["title"].alias("title"),
                        n["description"].alias("description"), n["venue"]["name"].alias("venue_name"),
                        n["venue"]["address"].alias("venue_address"), n["venue"]["lat"].alias("latitude"),
                        n["venue"]["lng"].alias("longitude"), n["eventUrl"].alias("event_url"),
                        n["imageUrl"].alias("image_url"), n["dateTime"].alias("timestamp"),
                        n["going"].alias("going_count"))


def conform_countries(df: DataFrame, countries: DataFrame, renames: dict, patches: DataFrame) -> DataFrame:
    """Rename list fields, add alpha-3 codes from the country table, append patch rows."""
    out = df.withColumnsRenamed(renames)
    codes = countries.groupBy("country_2_code").agg(F.min_by("country_3_code", "geonameid").alias("country_3_code"))
    out = out.join(codes, "country_2_code", "left")
    return out.unionByName(patches.select(*out.columns))


def conform_places(df: DataFrame, countries: DataFrame, keep=(), drop=(), code_col: str = "code") -> DataFrame:
    """Flatten API place records keeping listed nested fields, rename the code to
    ``country_2_code`` and add the alpha-3 code."""
    flat = flatten(df, keep=keep).drop(*drop).withColumnRenamed(code_col, "country_2_code")
    codes = countries.groupBy("country_2_code").agg(F.min_by("country_3_code", "geonameid").alias("country_3_code"))
    return flat.join(codes, "country_2_code", "left")


COUNTRY_RECORD = ("code string, status string, geonameid bigint, name string, population bigint, area_size string, "
                  "total_cities int, capital struct<name: string, geonameid: bigint>, currency struct<code: string>, "
                  "timezone struct<code: string>, continent struct<name: string>, languages map<string, string>, "
                  "territories map<string, string>")


def country_details(payloads: DataFrame, text_col: str, countries: DataFrame) -> DataFrame:
    """Flat details of each country record, with its languages and territories as maps.

    The alpha-3 code is that of the country with the record's alpha-2 code; of
    several the smallest geonameid counts.
    """
    records = payloads.select(F.from_json(F.col(text_col), COUNTRY_RECORD).alias("r")).select("r.*")
    flat = flatten(records, keep=("languages", "territories")).drop("status").withColumnRenamed("code", "country_2_code")
    codes = countries.groupBy("country_2_code").agg(
        F.min(F.struct(F.col("geonameid").isNull(), "geonameid", "country_3_code")).alias("_first"))
    return flat.join(codes, "country_2_code", "left").select(
        "geonameid", "name", "population", "country_2_code", F.col("_first.country_3_code").alias("country_3_code"),
        "capital_name", "capital_geonameid", "area_size", "languages", "territories", "total_cities", "currency_code",
        "timezone_code", "continent_name")


# Field names of the paged country list, and the rows it lacks.
COUNTRY_LIST_RENAMES = {"code": "country_2_code", "name": "country_name",
                        "currencyCodes": "currency_codes", "wikiDataId": "wiki_data_id"}
COUNTRY_PATCHES = [("PR", "Puerto Rico", ["USD"], "Q1183", "PRI")]


def country_patches(spark) -> DataFrame:
    """The fixed patch rows appended to the country list."""
    return spark.createDataFrame(
        COUNTRY_PATCHES, "country_2_code string, country_name string, currency_codes array<string>, "
                         "wiki_data_id string, country_3_code string")
