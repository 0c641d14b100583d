"""Which web pages to keep, from rules on addresses and from who links to whom.

A rule allows or blocks a host, its subdomains and a start of the path. Pages
that no rule covers are judged by their host: trust flows from hosts that the
rules allow along their links, distrust from blocked hosts back to those that
link to them. Both are personalised PageRank over the links between hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelake.llm import corpus_table
from placelake.operators.relational import materialize

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))

# Share of a score that a host passes on along its links.
PASSED_ON = 0.85
# A host is blocked from this distrust on, where it exceeds its trust.
LEAST_DISTRUST = 0.1
# The scores are final when no host's changes more than this.
EXACTNESS = 1e-4
MOST_STEPS = 100

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = "(?s)^.*?://([^/?#]*)([^?#]*)"
_LINKS = r"""(?is)<a\s[^>]*?\bhref\s*=\s*["']?\s*([^"'\s>]*)"""


def host_of(url: Column) -> Column:
    """Host with A-Z lower-cased; empty for NULL and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def linked_host(link: Column, host: Column) -> Column:
    """Host that a link on a page of ``host`` leads to; NULL for mail and other schemes."""
    return (F.when(link.rlike("(?i)^https?://"), host_of(link))
            .when(link.startswith("//"), host_of(F.concat(F.lit("http:"), link)))
            .when(~link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), host))


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, n``: links between hosts, and of hosts to themselves, of pages with ``host, html``."""
    links = F.regexp_extract_all("html", F.lit(_LINKS), 1)
    targets = F.transform(links, lambda link: linked_host(link, F.col("host")))
    return (pages.where("host != ''").select(F.col("host").alias("source"), F.explode(targets).alias("target"))
            .where("target != ''").groupBy("source", "target").agg(F.count("*").alias("n")))


def rules_of_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, rules``: the rules for each host or a domain above it, longest first."""
    at = F.instr("rule", "/")
    rules = rules.select(F.substr("rule", F.lit(1), at - 1).alias("domain"), F.substr("rule", at).alias("start"),
                         "rule", "verdict").distinct()
    most = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 0
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))),
                          lambda k: F.array_join(F.slice(labels, -k, k), "."))
    entry = F.struct((-F.length("rule")).alias("order"), (-F.length("domain")).alias("inner"),
                     F.col("verdict") == "allow", "start", "rule", "verdict")
    if not most:
        return hosts.select("host", F.array(F.struct(
            F.lit("").alias("start"), F.lit("").alias("rule"), F.lit("").alias("verdict"))).alias("rules")).limit(0)
    return (hosts.select("host", F.explode(domains).alias("domain")).join(rules, "domain")
            .groupBy("host").agg(F.sort_array(F.collect_list(entry)).alias("rules")))


def host_scores(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host, trust, distrust`` from ``source, target, n`` links and ``host, trust, distrust`` seeds of 0 or 1.

    Hosts that no seed reaches are left out. A host's links to itself are solved
    for directly, and one without links to others keeps its own score.
    """
    both = links.select(F.col("source").alias("start"), F.col("target").alias("end"), "n", F.lit("trust").alias("kind"))
    both = both.union(links.select("target", "source", "n", F.lit("distrust")))
    own = F.sum(F.when(F.col("start") == F.col("end"), F.col("n")).otherwise(0))
    totals = both.groupBy("kind", "start").agg(F.sum("n").alias("total"), own.alias("own"))
    edges = materialize(both.where("start != end").join(totals, ["kind", "start"])
                        .select("kind", "start", "end", (PASSED_ON * F.col("n") / F.col("total")).alias("share")))
    keeps = 1 / (1 - PASSED_ON * F.coalesce(F.col("own") / F.col("total"), F.lit(1.0)))
    base = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust"))
                        .alias("kind", "seed")).where("seed > 0")
    base = base.select("kind", "host", ((1 - PASSED_ON) * F.col("seed")).alias("score"))
    totals = materialize(totals.select("kind", F.col("start").alias("host"), keeps.alias("keeps")))

    def settled(received: DataFrame) -> DataFrame:
        return (received.groupBy("kind", "host").agg(F.sum("score").alias("score"))
                .join(totals, ["kind", "host"], "left")
                .select("kind", "host", (F.col("score") * F.coalesce("keeps", F.lit(1 / (1 - PASSED_ON)))).alias("score")))

    scores = materialize(settled(base))
    for _ in range(MOST_STEPS if edges.take(1) else 0):
        passed = (edges.join(scores.withColumnRenamed("host", "start"), ["kind", "start"])
                  .select("kind", F.col("end").alias("host"), (F.col("share") * F.col("score")).alias("score")))
        later = materialize(settled(base.union(passed)))
        change = (later.join(scores.withColumnRenamed("score", "before"), ["kind", "host"], "left")
                  .agg(F.max(F.abs(F.col("score") - F.coalesce("before", F.lit(0.0))))).first()[0])
        scores = later
        if (change or 0) <= EXACTNESS:
            break

    def score(kind):
        return F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)

    return scores.groupBy("host").agg(score("trust"), score("distrust"))


def judged_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` per page.

    ``pages`` has ``page_id, url, html``; ``rules`` has ``rule`` (such as
    ``example.com/en/``) and ``verdict`` (allow or block). The longest fitting
    rule decides; of equal ones the one that blocks. Hosts on which the rules
    allow or block at least half of the pages start the flow of trust and
    distrust. Pages without a host, or on hosts that neither reaches, are
    allowed. Repeated pages are judged each; NULL ``html`` has no links.
    """
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    rules = materialize(rules_of_hosts(pages.select("host").distinct(), rules))
    fitting = F.get(F.filter("rules", lambda r: F.col("path").startswith(r["start"])), F.lit(0))
    # Saved, so that the join can split a host with very many pages before they are counted.
    ruled = materialize(pages.drop("html").join(rules, "host", "left").withColumn("fits", fitting).drop("rules"))

    def half(verdict):
        return (2 * F.count_if(F.col("fits.verdict") == verdict) >= F.count("*")).cast("int")

    seeds = ruled.where("host != ''").groupBy("host").agg(half("allow").alias("trust"), half("block").alias("distrust"))
    scores = host_scores(host_links(pages), seeds)
    blocked = (F.col("distrust") >= LEAST_DISTRUST) & (F.col("distrust") > F.col("trust"))
    return ruled.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("fits.rule").alias("rule"),
        F.coalesce("fits.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def judged_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the ``pages`` table by the rules above."""
    return judged_pages(corpus_table(spark, root, "pages"), spark.createDataFrame(RULES, "rule string, verdict string"))
