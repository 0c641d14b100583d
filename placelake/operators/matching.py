"""Name matching: containment joins, folded-name joins and country resolution.

The containment join never forms all pairs within a block. Each name is cut
into its substrings of the lengths that names on the other side actually
have, and those substrings are equi-joined with the other side's names. The
join emits exactly the containing pairs, and its work grows with the names
and their lengths, not with the square of a block's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelake.functions.text import fold_ascii, trim_unicode
from placelake.operators.relational import materialize


def _substrings_of_lengths(names: DataFrame, name_col: str, lengths_col: str) -> DataFrame:
    """Each distinct substring of ``name_col`` whose length is in ``lengths_col``."""
    n = F.length(F.col(name_col))
    subs = F.flatten(F.transform(
        F.filter(F.col(lengths_col), lambda l: l <= n),
        lambda l: F.transform(F.sequence(F.lit(1), n - l + 1), lambda i: F.substring(F.col(name_col), i, l))))
    return names.withColumn("_sub", F.explode(F.array_distinct(subs)))


def containing_pairs(left: DataFrame, right: DataFrame, block: str) -> DataFrame:
    """Distinct ``(block, left_name, right_name)`` where either name contains the other.

    Both inputs hold ``block`` and a ``name`` column of distinct non-empty
    names. Matching is exact and case-sensitive.
    """
    lnames = left.select(block, F.col("name").alias("left_name")).distinct()
    rnames = right.select(block, F.col("name").alias("right_name")).distinct()
    rlens = rnames.groupBy(block).agg(F.collect_set(F.length("right_name")).alias("_lens"))
    llens = lnames.groupBy(block).agg(F.collect_set(F.length("left_name")).alias("_lens"))
    # Right name inside a left name: cut left names at right-name lengths.
    right_in_left = (_substrings_of_lengths(lnames.join(rlens, block), "left_name", "_lens")
                     .select(block, "left_name", F.col("_sub").alias("right_name"))
                     .join(rnames, [block, "right_name"]))
    left_in_right = (_substrings_of_lengths(rnames.join(llens, block), "right_name", "_lens")
                     .select(block, "right_name", F.col("_sub").alias("left_name"))
                     .join(lnames, [block, "left_name"]))
    return (right_in_left.select(block, "left_name", "right_name")
            .unionByName(left_in_right.select(block, "left_name", "right_name")).distinct())


def containment_join(left: DataFrame, right: DataFrame, left_block: str, right_block: str,
                     left_name: str, right_name: str, right_cols=(), fold: bool = True) -> DataFrame:
    """Left rows joined to right entries whose (folded) names contain one another within a block.

    Returns every left column plus ``_left_key`` and ``_right_key`` (the
    compared names) and ``right_cols``. Empty names never match. Each side's
    distinct names are folded once and materialized (see
    :func:`~placelake.operators.relational.materialize`): the index, length and
    lookup branches all read them, and none repeats the fold or the lineage
    above. Distinct names per block are far fewer than the rows they name.
    """
    def folded(df, block, name, extra):
        base = (df.select(F.col(block).alias("_b"), F.col(name).alias("_name"), *extra)
                .where(F.col("_b").isNotNull() & F.col("_name").isNotNull()).distinct())
        key = fold_ascii(F.col("_name")) if fold else F.col("_name")
        return materialize(base.withColumn("_key", key).where(F.length("_key") > 0))

    lmap = folded(left, left_block, left_name, [])
    rmap = folded(right, right_block, right_name, list(right_cols))
    pairs = containing_pairs(lmap.select("_b", F.col("_key").alias("name")),
                             rmap.select("_b", F.col("_key").alias("name")), "_b")
    pairs = pairs.select("_b", F.col("left_name").alias("_left_key"), F.col("right_name").alias("_right_key"))
    matched = (lmap.select("_b", "_name", F.col("_key").alias("_left_key"))
               .join(pairs, ["_b", "_left_key"])
               .join(rmap.select("_b", F.col("_key").alias("_right_key"), *right_cols), ["_b", "_right_key"]))
    rows = (left.where(F.col(left_block).isNotNull() & F.col(left_name).isNotNull())
            .withColumn("_b", F.col(left_block)).withColumn("_name", F.col(left_name)))
    return rows.join(matched, ["_b", "_name"]).drop("_b", "_name")


def resolve_country(df: DataFrame, countries: DataFrame, name_col: str = "country_name",
                    code_col: str = "country_code", out_col: str = "resolved_code") -> DataFrame:
    """Alpha-3 code: the given code upper-cased, else a country by trimmed
    case-insensitive name, else a country whose alpha-2 code equals the name.

    Several matching countries give the one with the smallest geonameid.
    Unresolved rows get NULL; nothing raises.
    """
    def smallest(key_expr, alias):
        return (countries.select(key_expr.alias("_k"), "geonameid", "country_3_code")
                .groupBy("_k").agg(F.min_by("country_3_code", "geonameid").alias(alias)))

    by_name = smallest(F.lower(trim_unicode(F.col("name"))), "_by_name")
    by_alpha2 = smallest(F.col("country_2_code"), "_by_alpha2")
    out = (df.join(by_name, F.lower(trim_unicode(F.col(name_col))) == F.col("_k"), "left").drop("_k")
           .join(by_alpha2, F.upper(F.col(name_col)) == F.col("_k"), "left").drop("_k"))
    return out.withColumn(out_col, F.coalesce(F.upper(F.col(code_col)), F.col("_by_name"),
                                              F.col("_by_alpha2"))).drop("_by_name", "_by_alpha2")


def with_country_code(df: DataFrame, countries: DataFrame, overrides: dict[str, str], name_col: str = "country_name",
                      out_col: str = "country_code") -> DataFrame:
    """Alpha-3 code of each name: a country's name, else its alpha-2, else its alpha-3 code, in any case.

    Of several countries the smallest geonameid counts. Names that match none are
    looked up in ``overrides`` by their exact spelling; the rest get NULL.
    """
    keys = F.array(*[F.struct(F.lit(rank).alias("rank"), F.lower(c).alias("key"))
                     for rank, c in enumerate(["name", "country_2_code", "country_3_code"])])
    known = (countries.select(F.explode(keys).alias("k"), "geonameid", "country_3_code")
             .where("k.key IS NOT NULL AND country_3_code IS NOT NULL").groupBy(F.col("k.key").alias("_key"))
             .agg(F.min(F.struct("k.rank", F.col("geonameid").isNull(), "geonameid", "country_3_code")).alias("_known")))
    others = df.sparkSession.createDataFrame(list(overrides.items()), "_name string, _other string")
    return (df.join(known, F.lower(name_col) == F.col("_key"), "left")
            .join(others, F.col(name_col) == F.col("_name"), "left")
            .withColumn(out_col, F.coalesce("_known.country_3_code", "_other"))
            .drop("_key", "_known", "_name", "_other"))
