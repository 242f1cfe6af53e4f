"""Per-owner content counts: how many pool items and challenge placements each
user owns, by challenge kind, and how many of them are recent.

Every count is aggregated by container first (pool or challenge) and only then
joined to its container and rolled up by owner. Item and placement rows are
the large, skewed side (one shared challenge can hold a large share of all
placements); aggregating them before the join lets Spark's partial (map-side)
aggregation collapse a hot container to one row per task before any shuffle,
and the joins that follow see one row per container instead of one per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerpack.config import (ASSESSMENT, LIVE, RECENT_CUTOFF, SELECTION_THRESHOLD,
                              VIDEO, cutoff_instant)

COUNT_COLUMNS = ("pool_items", "challenge_items", "assessment_items",
                 "live_items", "video_items")


def is_recent(created_at: Column | str = "createdAt", cutoff=RECENT_CUTOFF,
              wall_clock: bool = False) -> Column:
    """True when the row was created strictly after the cutoff instant (UTC).

    NULL timestamps give NULL, which every count treats as not recent. For a
    column without a time zone (``TIMESTAMP_NTZ``, ``wall_clock=True``) the
    stored values are read as UTC wall-clock times, whatever the session's
    time zone.
    """
    col = F.col(created_at) if isinstance(created_at, str) else created_at
    instant = cutoff_instant(cutoff)
    if wall_clock:
        # A typed literal: the wall-clock value as written, with no zone applied.
        return col > F.expr(f"TIMESTAMP_NTZ '{instant:%Y-%m-%d %H:%M:%S.%f}'")
    return col > F.lit(instant)


def recent_in(df: DataFrame, column: str = "createdAt", cutoff=RECENT_CUTOFF) -> Column:
    """:func:`is_recent` for ``df.column``, following the column's timestamp type."""
    wall_clock = isinstance(df.schema[column].dataType, T.TimestampNTZType)
    return is_recent(column, cutoff, wall_clock)


def created_after(df: DataFrame, cutoff=RECENT_CUTOFF,
                  column: str = "createdAt") -> DataFrame:
    """Keep rows created strictly after the cutoff; the filter reaches the scan."""
    return df.where(recent_in(df, column, cutoff))


def _items_per_pool(item: DataFrame, cutoff) -> DataFrame:
    return (item.groupBy("poolId")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(recent_in(item, "createdAt", cutoff)).alias("n_recent")))


def _placements_per_challenge(challenge_item: DataFrame, cutoff) -> DataFrame:
    return (challenge_item.groupBy("challengeId")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(recent_in(challenge_item, "createdAt", cutoff))
                 .alias("n_recent")))


def pool_item_counts(t) -> DataFrame:
    """Item rows per pool owner id; items with a NULL or unknown pool count nowhere.

    Owners need not be users, and a NULL owner id is one group.
    """
    per_pool = t["item"].groupBy("poolId").agg(F.count(F.lit(1)).alias("n"))
    pools = t["pool"].select(F.col("id").alias("poolId"), "ownerId")
    return (per_pool.join(pools, "poolId")
            .groupBy("ownerId").agg(F.sum("n").alias("pool_items")))


def challenge_type_counts(t) -> DataFrame:
    """Placement rows per challenge owner and render type, repeats included.

    The render type is taken as stored, so ``live`` and ``LIVE`` are separate
    groups, and NULL owners or types form groups of their own.
    """
    per_challenge = (t["challenge_item"].groupBy("challengeId")
                     .agg(F.count(F.lit(1)).alias("n")))
    challenges = t["challenge"].select(F.col("id").alias("challengeId"),
                                       "ownerId", "renderType")
    return (per_challenge.join(challenges, "challengeId")
            .groupBy("ownerId", "renderType").agg(F.sum("n").alias("n")))


def _typed(render_type: Column, n: Column, kind: str) -> Column:
    return F.when(render_type == F.lit(kind), n).otherwise(F.lit(0))


def challenge_count_pivot(type_counts: DataFrame) -> DataFrame:
    """Per owner: placements in assessment, video and live challenges and in all.

    The total counts every render type, NULL and unknown ones included, so the
    three typed counts need not add up to it. A three-value pivot followed by
    a sum would lose the other types, so each count is a conditional sum.
    """
    rt, n = F.col("renderType"), F.col("n")
    return (type_counts.groupBy("ownerId")
            .agg(F.sum(_typed(rt, n, ASSESSMENT)).alias("assessment_items"),
                 F.sum(_typed(rt, n, VIDEO)).alias("video_items"),
                 F.sum(_typed(rt, n, LIVE)).alias("live_items"),
                 F.sum(n).alias("challenge_items")))


def content_by_owner(t, cutoff=RECENT_CUTOFF) -> DataFrame:
    """All lifetime and recent counts per owner id in one aggregation.

    Pools and challenges each contribute one row per container, carrying that
    container's counts in the columns that apply to it; the union is rolled up
    once by owner. Owner ids that are no user are kept here and dropped by the
    join to ``app_user`` that follows.
    """
    zero = F.lit(0).cast("long")
    pools = t["pool"].select(F.col("id").alias("poolId"), "ownerId")
    challenges = t["challenge"].select(F.col("id").alias("challengeId"),
                                       "ownerId", "renderType")
    from_pools = (_items_per_pool(t["item"], cutoff).join(pools, "poolId")
                  .select("ownerId",
                          F.col("n").alias("pool_items"),
                          zero.alias("challenge_items"),
                          zero.alias("assessment_items"),
                          zero.alias("live_items"),
                          zero.alias("video_items"),
                          F.col("n_recent").alias("recent_items")))
    rt, n = F.col("renderType"), F.col("n")
    from_challenges = (_placements_per_challenge(t["challenge_item"], cutoff)
                       .join(challenges, "challengeId")
                       .select("ownerId",
                               zero.alias("pool_items"),
                               n.alias("challenge_items"),
                               _typed(rt, n, ASSESSMENT).alias("assessment_items"),
                               _typed(rt, n, LIVE).alias("live_items"),
                               _typed(rt, n, VIDEO).alias("video_items"),
                               F.col("n_recent").alias("recent_items")))
    sums = [F.sum(c).alias(c) for c in COUNT_COLUMNS + ("recent_items",)]
    return (from_pools.unionByName(from_challenges)
            .groupBy("ownerId").agg(*sums)
            .withColumn("num_items", F.col("pool_items") + F.col("challenge_items")))


def owner_counts(users: DataFrame, pool_counts: DataFrame,
                 challenge_counts: DataFrame) -> DataFrame:
    """Attach both per-owner aggregates to every user (step-by-step form).

    ``pool_counts`` is :func:`pool_item_counts`, ``challenge_counts`` is
    :func:`challenge_count_pivot`; users without content get NULL counts and a
    ``num_items`` of 0.
    """
    pools = pool_counts.withColumnRenamed("ownerId", "id")
    challenges = challenge_counts.withColumnRenamed("ownerId", "id")
    return (users.join(pools, "id", "left").join(challenges, "id", "left")
            .withColumn("num_items", F.coalesce("pool_items", F.lit(0))
                        + F.coalesce("challenge_items", F.lit(0))))


def total_threshold(counts: DataFrame, more_than: int = SELECTION_THRESHOLD,
                    column: str = "num_items") -> DataFrame:
    """Keep rows whose total is strictly greater than ``more_than``."""
    return counts.where(F.col(column) > F.lit(more_than))


def owner_item_counts(t, cutoff=RECENT_CUTOFF) -> DataFrame:
    """Lifetime counts for every ``app_user`` row; users with no content get 0s."""
    counts = content_by_owner(t, cutoff).withColumnRenamed("ownerId", "id")
    users = t["app_user"].select("id")
    cols = COUNT_COLUMNS + ("num_items",)
    return (users.join(counts, "id", "left")
            .select("id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                            for c in cols]))


def recent_item_counts(t, cutoff=RECENT_CUTOFF) -> DataFrame:
    """Recent pool items and placements per user, for users with at least one.

    Only the item's or placement's own ``createdAt`` matters, and the filter is
    applied before anything else so it reaches both Parquet scans.
    """
    zero = F.lit(0).cast("long")
    items = created_after(t["item"].select("poolId", "createdAt"), cutoff)
    placements = created_after(t["challenge_item"].select("challengeId", "createdAt"),
                               cutoff)
    pools = t["pool"].select(F.col("id").alias("poolId"), "ownerId")
    challenges = t["challenge"].select(F.col("id").alias("challengeId"), "ownerId")
    from_pools = (items.groupBy("poolId").agg(F.count(F.lit(1)).alias("n"))
                  .join(pools, "poolId")
                  .select("ownerId", F.col("n").alias("pool_items"),
                          zero.alias("challenge_items")))
    from_challenges = (placements.groupBy("challengeId")
                       .agg(F.count(F.lit(1)).alias("n"))
                       .join(challenges, "challengeId")
                       .select("ownerId", zero.alias("pool_items"),
                               F.col("n").alias("challenge_items")))
    per_owner = (from_pools.unionByName(from_challenges)
                 .groupBy("ownerId")
                 .agg(F.sum("pool_items").alias("pool_items"),
                      F.sum("challenge_items").alias("challenge_items"))
                 .withColumnRenamed("ownerId", "id"))
    users = t["app_user"].select("id")
    return (users.join(per_owner, "id")
            .withColumn("num_items", F.col("pool_items") + F.col("challenge_items"))
            .where(F.col("num_items") >= 1))


def selected_counts(t, more_than: int = SELECTION_THRESHOLD,
                    cutoff=RECENT_CUTOFF) -> DataFrame:
    """Users with more than ``more_than`` items, with all their counts.

    Columns: the ``app_user`` columns, the five counts, ``recent_items`` and
    ``num_items``. For a threshold of 0 or more only owners with content can
    qualify, so an inner join from the owner aggregate is exact; a negative
    threshold keeps users with no content through an outer join.
    """
    counts = content_by_owner(t, cutoff).withColumnRenamed("ownerId", "id")
    users = t["app_user"].select("id", "username", "email", "googleEmail")
    if more_than >= 0:
        joined = users.join(counts, "id")
    else:
        cols = COUNT_COLUMNS + ("recent_items", "num_items")
        joined = (users.join(counts, "id", "left")
                  .select("id", "username", "email", "googleEmail",
                          *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                            for c in cols]))
    return total_threshold(joined, more_than)


# Checking SQL (DuckDB, over the snapshot tables as views), stating what the
# jobs above return; tests compare the jobs with it.

RECENT_SQL_PREDICATE = "createdAt > TIMESTAMPTZ '2023-10-01 00:00:00+00'"

POOL_ITEM_COUNTS_SQL = """
SELECT p.ownerId, COUNT(*)::BIGINT AS pool_items
FROM item i JOIN pool p ON i.poolId = p.id
GROUP BY p.ownerId
"""

CHALLENGE_TYPE_COUNTS_SQL = """
SELECT c.ownerId, c.renderType, COUNT(*)::BIGINT AS n
FROM challenge_item ci JOIN challenge c ON ci.challengeId = c.id
GROUP BY c.ownerId, c.renderType
"""

CHALLENGE_COUNT_PIVOT_SQL = """
SELECT c.ownerId,
       COUNT(*) FILTER (WHERE c.renderType = 'ASSESSMENT')::BIGINT AS assessment_items,
       COUNT(*) FILTER (WHERE c.renderType = 'VIDEO')::BIGINT AS video_items,
       COUNT(*) FILTER (WHERE c.renderType = 'LIVE')::BIGINT AS live_items,
       COUNT(*)::BIGINT AS challenge_items
FROM challenge_item ci JOIN challenge c ON ci.challengeId = c.id
GROUP BY c.ownerId
"""

# Per owner id: lifetime counts by kind and recent counts, users or not.
CONTENT_BY_OWNER_CTE = f"""
content AS (
    SELECT p.ownerId AS id, COUNT(*) AS pool_items, 0 AS challenge_items,
           0 AS assessment_items, 0 AS live_items, 0 AS video_items,
           COUNT(*) FILTER (WHERE i.{RECENT_SQL_PREDICATE}) AS recent_pool,
           0 AS recent_challenge
    FROM item i JOIN pool p ON i.poolId = p.id GROUP BY p.ownerId
    UNION ALL
    SELECT c.ownerId, 0, COUNT(*),
           COUNT(*) FILTER (WHERE c.renderType = 'ASSESSMENT'),
           COUNT(*) FILTER (WHERE c.renderType = 'LIVE'),
           COUNT(*) FILTER (WHERE c.renderType = 'VIDEO'),
           0, COUNT(*) FILTER (WHERE ci.{RECENT_SQL_PREDICATE})
    FROM challenge_item ci JOIN challenge c ON ci.challengeId = c.id GROUP BY c.ownerId
),
per_owner AS (
    SELECT id, SUM(pool_items)::BIGINT AS pool_items,
           SUM(challenge_items)::BIGINT AS challenge_items,
           SUM(assessment_items)::BIGINT AS assessment_items,
           SUM(live_items)::BIGINT AS live_items, SUM(video_items)::BIGINT AS video_items,
           SUM(recent_pool)::BIGINT AS recent_pool,
           SUM(recent_challenge)::BIGINT AS recent_challenge,
           (SUM(pool_items) + SUM(challenge_items))::BIGINT AS num_items
    FROM content GROUP BY id
)"""

# The users selected for export (more than 10 items), with their counts.
SELECTED_USERS_CTE = CONTENT_BY_OWNER_CTE + """,
selected AS (
    SELECT u.id, u.username, u.email, u.googleEmail, o.pool_items, o.challenge_items,
           o.assessment_items, o.live_items, o.video_items,
           (o.recent_pool + o.recent_challenge)::BIGINT AS recent_items, o.num_items
    FROM app_user u JOIN per_owner o ON u.id = o.id
    WHERE o.num_items > 10
)"""

OWNER_ITEM_COUNTS_SQL = "WITH " + CONTENT_BY_OWNER_CTE + """
SELECT u.id,
       COALESCE(o.pool_items, 0)::BIGINT AS pool_items,
       COALESCE(o.challenge_items, 0)::BIGINT AS challenge_items,
       COALESCE(o.assessment_items, 0)::BIGINT AS assessment_items,
       COALESCE(o.live_items, 0)::BIGINT AS live_items,
       COALESCE(o.video_items, 0)::BIGINT AS video_items,
       COALESCE(o.num_items, 0)::BIGINT AS num_items
FROM app_user u LEFT JOIN per_owner o ON u.id = o.id
"""

# Users with content, as a stream of items and placements keeps them.
OWNER_COUNTS_WITH_CONTENT_SQL = "WITH " + CONTENT_BY_OWNER_CTE + """
SELECT u.id, o.pool_items, o.challenge_items, o.assessment_items, o.live_items,
       o.video_items, o.num_items
FROM app_user u JOIN per_owner o ON u.id = o.id
WHERE o.num_items >= 1
"""

RECENT_ITEM_COUNTS_SQL = "WITH " + CONTENT_BY_OWNER_CTE + """
SELECT u.id, o.recent_pool AS pool_items, o.recent_challenge AS challenge_items,
       (o.recent_pool + o.recent_challenge)::BIGINT AS num_items
FROM app_user u JOIN per_owner o ON u.id = o.id
WHERE o.recent_pool + o.recent_challenge >= 1
"""
