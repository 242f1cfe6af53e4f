"""User profiles: who is exported, and the counts written to metadata.json."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerpack.config import RECENT_CUTOFF, SELECTION_THRESHOLD
from ownerpack.operators import counts
from ownerpack.operators.counts import selected_counts
from ownerpack.operators.ranking import with_positions


def profile_record(counts: DataFrame) -> DataFrame:
    """Shape selected counts into the profile record, in metadata.json key order."""
    def n(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return counts.select(
        "id", "username", "email", "googleEmail",
        F.struct(n("num_items").alias("all"),
                 n("pool_items").alias("poolItems"),
                 n("challenge_items").alias("challengeItems"),
                 n("assessment_items").alias("assessmentItems"),
                 n("live_items").alias("liveItems"),
                 n("video_items").alias("videoItems")).alias("itemCounts"),
        n("recent_items").alias("recentItemCount"))


def attach_recent(profiles: DataFrame, recent: DataFrame) -> DataFrame:
    """Set each profile's recent count from ``recent(id, num_items)``; 0 when absent.

    Users in ``recent`` that are not profiled are ignored.
    """
    found = recent.select("id", F.col("num_items").alias("_recent"))
    return (profiles.drop("recentItemCount").join(found, "id", "left")
            .withColumn("recentItemCount", F.coalesce("_recent", F.lit(0)).cast("long"))
            .select("id", "username", "email", "googleEmail", "itemCounts",
                    "recentItemCount"))


def user_profiles_stepwise(t, more_than: int = SELECTION_THRESHOLD,
                           cutoff=RECENT_CUTOFF) -> DataFrame:
    """The profiles built one step at a time: per-kind aggregates, two outer
    joins, the threshold, then the recent counts attached.

    Same rows as :func:`user_profiles`, which fuses these steps into one
    aggregation; kept as the readable definition and for checking the fused form.
    """
    pivot = counts.challenge_count_pivot(counts.challenge_type_counts(t))
    users = t["app_user"].select("id", "username", "email", "googleEmail")
    joined = counts.owner_counts(users, counts.pool_item_counts(t), pivot)
    selected = counts.total_threshold(joined, more_than).withColumn("recent_items", F.lit(0))
    return attach_recent(profile_record(selected), counts.recent_item_counts(t, cutoff))


def user_profiles(t, more_than: int = SELECTION_THRESHOLD,
                  cutoff=RECENT_CUTOFF) -> DataFrame:
    """Select users with more than ``more_than`` items and profile them.

    One aggregation over the union of pool and challenge content gives the
    lifetime counts by kind and the recent count together, so selection and
    profiling share a single pass over the item and placement tables.
    """
    return profile_record(selected_counts(t, more_than, cutoff))


def users_by_total(t, more_than: int = SELECTION_THRESHOLD) -> DataFrame:
    """Selected users ranked by lifetime total, largest first (position 1..N)."""
    counts = selected_counts(t, more_than).select("id", "num_items")
    return with_positions(counts, [F.col("num_items").desc(), F.col("id").asc()])


def recent_users_by_total(t, cutoff=RECENT_CUTOFF) -> DataFrame:
    """Users with recent content ranked by recent total, smallest first."""
    from ownerpack.operators.counts import recent_item_counts
    counts = recent_item_counts(t, cutoff).select("id", "num_items")
    return with_positions(counts, [F.col("num_items").asc(), F.col("id").asc()])


# Checking SQL (DuckDB). Positions break ties by id, as the jobs do.

USER_PROFILES_SQL = "WITH " + counts.SELECTED_USERS_CTE + """
SELECT id, username, email, googleEmail,
       struct_pack("all" := num_items, poolItems := pool_items,
                   challengeItems := challenge_items, assessmentItems := assessment_items,
                   liveItems := live_items, videoItems := video_items) AS itemCounts,
       recent_items AS recentItemCount
FROM selected
"""

USERS_BY_TOTAL_SQL = "WITH " + counts.SELECTED_USERS_CTE + """
SELECT (ROW_NUMBER() OVER (ORDER BY num_items DESC, id))::BIGINT AS position,
       id, num_items
FROM selected
"""

RECENT_USERS_BY_TOTAL_SQL = "WITH " + counts.CONTENT_BY_OWNER_CTE + """
SELECT (ROW_NUMBER() OVER (ORDER BY o.recent_pool + o.recent_challenge, u.id))::BIGINT
           AS position,
       u.id, (o.recent_pool + o.recent_challenge)::BIGINT AS num_items
FROM app_user u JOIN per_owner o ON u.id = o.id
WHERE o.recent_pool + o.recent_challenge >= 1
"""
