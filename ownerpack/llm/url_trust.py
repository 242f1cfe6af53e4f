"""Judge page addresses by rules and, where none fits, by the trust of their host.

Trust flows from hosts that the rules allow along links, as in personalised
PageRank. Distrust flows from blocked hosts against the links: a host takes on
the mean distrust of the hosts it links to, however many others link there.
Both are computed over host edges with joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerpack.llm.shared import join_counted, stored

# Host, path and verdict; a rule also fits all subdomains and longer paths.
DEFAULT_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
                 ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
DAMPING = 0.85
# A host is blocked when its distrust exceeds this and its trust. A seed has 0.15 by itself.
DISTRUST = 0.1
# Propagation ends when a step changes no score by more than this; every later
# step would change it less, by at most 6 times as much in all.
TOLERANCE = 1e-4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without it."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules as a table: rule_host, rule_path, verdict."""
    rows = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("rule_host", "rule_path", "verdict"), r)]) for r in rules])
    return spark.range(1).select(F.inline(rows))


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts, once each: from_host, to_host. ``pages`` has host and html."""
    links = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?([a-z][a-z0-9+.-]*://[^"'\s>]+)"""), 1)
    return (pages.select(F.col("host").alias("from_host"), F.explode(links).alias("url"))
            .select("from_host", url_host(F.col("url")).alias("to_host"))
            .filter("from_host <> '' and to_host <> '' and from_host <> to_host").distinct())


def propagate(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Trust and distrust of every host reached: kind, host, score.

    ``seeds`` has the same columns. Every seed keeps its own weight, so scores
    do not shrink as the graph grows. Damping makes the changes fade, so the
    number of steps grows with the logarithm of the seeds' weight at most.
    """
    edges = edges.join(edges.groupBy("from_host").agg(F.count("*").alias("links")), "from_host")
    flows = stored(edges.select(F.lit("trust").alias("kind"), F.col("from_host").alias("host"), F.col("to_host").alias("next"), "links")
                   .union(edges.select(F.lit("distrust"), "to_host", "from_host", "links")), "flows")
    start = seeds.select("kind", "host", (F.col("score") * (1 - DAMPING)).alias("score"))
    scores = stored(start, "scores")
    moved = 1.0 if flows.take(1) else 0.0
    while moved > TOLERANCE:
        passed = scores.join(flows, ["kind", "host"]).select(
            "kind", F.col("next").alias("host"), (F.col("score") * DAMPING / F.col("links")).alias("score"))
        after = stored(start.union(passed).groupBy("kind", "host").agg(F.sum("score").alias("score")), "scores")
        moved = (after.union(scores.select("kind", "host", -F.col("score"))).groupBy("kind", "host")
                 .agg(F.abs(F.sum("score")).alias("change")).agg(F.max("change")).first()[0]) or 0.0
        scores = after
    return scores


def judge_urls(pages: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Allow or block every page: page_id, host, path, rule, verdict, trust, distrust.

    The longest fitting rule decides and is named in ``rule``, like ``net/``.
    Without one, a host whose distrust exceeds both a threshold and its trust is
    blocked. Hosts start with the share of their pages that rules allow or block.

    A null address or one without ``://`` has an empty host and path, fits no
    rule and is allowed. Null page contents have no links. Every input row
    gives one row; other columns are ignored.
    """
    rules = rule_table(pages.sparkSession, DEFAULT_RULES) if rules is None else rules
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    hosts = stored(parts.groupBy("host").count(), "hosts")
    suffixes = F.expr("transform(sequence(1, size(split(host, '[.]'))), i -> substring_index(host, '.', -i))")
    text = F.concat("rule_host", "rule_path")
    fitting = stored(
        hosts.select("host", F.explode(suffixes).alias("rule_host")).join(rules, "rule_host").groupBy("host")
        .agg(F.collect_set(F.struct(F.length(text).alias("size"), F.length("rule_host").alias("host_size"),
                                    "rule_path", text.alias("rule"), "verdict")).alias("rules")), "rules")
    best = F.array_max(F.filter("rules", lambda r: F.startswith("path", r["rule_path"])))
    ruled = (join_counted(parts, fitting, "host", "left", 400)
             .withColumn("best", best).select("page_id", "host", "path", "best.rule", F.col("best.verdict").alias("ruled")))

    counts = ruled.groupBy("host", "ruled").agg(F.count("*").alias("n")).join(hosts, "host")
    seeds = (counts.filter("ruled is not null and host <> ''")
             .select(F.when(F.col("ruled") == "allow", "trust").otherwise("distrust").alias("kind"), "host",
                     (F.col("n") / F.col("count")).alias("score")))
    edges = host_edges(pages.select(url_host(F.col("url")).alias("host"), "html"))
    scores = stored(propagate(seeds, stored(edges, "edges")).groupBy("host").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")]), "trust")
    judged = join_counted(ruled, scores, "host", "left", 100).fillna(0.0, ["trust", "distrust"])
    by_host = F.when(F.expr(f"distrust > {DISTRUST} and distrust > trust"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"), "trust", "distrust")
