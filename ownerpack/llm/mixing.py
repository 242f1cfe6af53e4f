"""Mix sources to target weights with a hierarchical token budget.

Texts form a tree: domain, language, source. The budget flows down by weight. A
node that cannot use its share, because its texts are too few even when
repeated, passes the rest to its siblings; only what all siblings together
cannot use reaches the next branch above. Each leaf then takes texts in a seeded
random order, whole epochs first and then as many as fit.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ownerpack.llm.shared import join_counted, stored

LEVELS = ("domain", "lang", "source")
# Parts of a leaf's random order whose tokens are summed before single texts are.
_BUCKETS = 4096

Weights = Mapping[str, Mapping[str, float]]
# Long texts carry the most context, short ones the least; English leads the languages.
DEFAULT_WEIGHTS: Weights = {"domain": {"short": 1.0, "article": 3.0, "long": 2.0}, "lang": {"en": 3.0}}


def length_domain(text: str = "text") -> Column:
    """A domain by the size of the text, for corpora that name none."""
    size = F.octet_length(text)
    return F.when(size < 1000, "short").when(size < 20_000, "article").otherwise("long")


def estimated_tokens(text: str = "text") -> Column:
    """Four bytes a token, rounded up."""
    return F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4).cast("long")


def allocate(leaves: DataFrame, budget: int, weights: Weights, max_epochs: int) -> DataFrame:
    """Tokens for each leaf: the ``leaves`` (levels, tokens) with a column ``share``.

    Among siblings, those whose capacity per unit of weight is least are filled
    first; the others divide what is left by weight. A branch's capacity is that
    of all its leaves, so nothing given to it is lost further down.
    """
    given = leaves.withColumn("capacity", F.col("tokens") * max_epochs).withColumn("budget", F.lit(float(budget)))
    for depth, level in enumerate(LEVELS):
        parent = list(LEVELS[:depth])
        named = weights.get(level, {})
        weight = F.lit(1.0)
        for name, value in named.items():
            weight = F.when(F.col(level) == name, float(value)).otherwise(weight)
        nodes = (given.groupBy(*parent, level).agg(F.sum("capacity").cast("double").alias("room"), F.first("budget").alias("above"))
                 .withColumn("weight", weight))
        order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), level)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        left = F.greatest(F.col("above") - F.coalesce(F.sum("room").over(before), F.lit(0.0)), F.lit(0.0))
        nodes = (nodes.withColumn("left", left).withColumn("rest", F.sum("weight").over(onward))
                 .withColumn("full", F.col("room") * F.col("rest") <= F.col("left") * F.col("weight")))
        # The first node that is not filled sets the rate for all after it.
        rate = F.first(F.when(~F.col("full"), F.col("left") / F.col("rest")), ignorenulls=True).over(
            order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        nodes = nodes.withColumn("rate", rate).select(
            *parent, level, F.when(F.col("full"), F.col("room")).otherwise(F.col("rate") * F.col("weight")).alias("budget"))
        given = given.drop("budget").join(nodes, [*parent, level])
    return given.select(*LEVELS, "tokens", F.floor(F.col("budget") + 1e-6).alias("share"))


def mix(docs: DataFrame, budget_share: float = 0.8, weights: Weights = DEFAULT_WEIGHTS, max_epochs: int = 4,
        seed: int = 17, domain: Column | None = None) -> DataFrame:
    """Choose texts by weight: doc_id, epoch, n_tokens, domain, lang, source.

    ``budget_share`` is the size of the mixture as a share of all tokens.
    ``weights`` maps level and name to a weight; 1 where it says nothing. A text
    can be chosen once in each of ``max_epochs`` epochs, numbered from 0.

    Null languages and sources form nodes of their own, named by an empty
    string. Texts without tokens and rows without a ``doc_id`` are never chosen.
    Rows that repeat an id are texts of their own. Other columns are ignored.
    """
    texts = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), estimated_tokens().alias("n_tokens"),
        (length_domain() if domain is None else domain).alias("domain"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
        .filter("doc_id is not null and n_tokens > 0"), "texts")
    leaves = texts.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"))
    budget = int((texts.agg(F.sum("n_tokens")).first()[0] or 0) * budget_share)
    shares = stored(allocate(leaves, budget, weights, max_epochs)
                    .withColumn("full", F.expr("share div tokens")).withColumn("rest", F.expr("share % tokens")), "shares")

    placed = join_counted(texts, shares.drop("tokens", "share"), list(LEVELS), "inner", 200)
    columns = ["doc_id", "epoch", "n_tokens", *LEVELS]
    whole = (placed.filter("full > 0").withColumn("epoch", F.explode(F.expr("sequence(0L, full - 1)"))).select(columns))

    # The last, partial epoch: first whole buckets of the random order, then texts in the next bucket.
    last = (placed.filter("rest > 0").withColumnRenamed("full", "epoch")
            .withColumn("place", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
            .withColumn("bucket", F.pmod("place", F.lit(_BUCKETS))))
    sums = last.groupBy(*LEVELS, "bucket").agg(F.sum("n_tokens").alias("inside"), F.first("rest").alias("allowed"))
    reach = F.sum("inside").over(Window.partitionBy(*LEVELS).orderBy("bucket"))
    edge = stored(sums.withColumn("reach", reach).filter("reach > allowed").groupBy(*LEVELS)
                  .agg(F.min(F.struct("bucket", (F.col("reach") - F.col("inside")).alias("before"))).alias("edge")), "edges")
    last = join_counted(last, edge, list(LEVELS), "inner", 200)
    running = F.sum("n_tokens").over(Window.partitionBy(*LEVELS).orderBy("place", "doc_id")
                                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    partial = (last.filter("bucket < edge.bucket").select(columns)
               .union(last.filter("bucket = edge.bucket").withColumn("running", running + F.col("edge.before"))
                      .filter("running <= rest").select(columns)))
    return whole.union(partial)
