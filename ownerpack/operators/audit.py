"""Data-quality reports over the snapshot: what the counts include, what the
export drops, and which names would break the export's files.

Each report aggregates the large table by its own key before joining the
small one, so a hot container or tag becomes one row per task before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownerpack.config import COUNTED_RENDER_TYPES

BAD_NAME = "bad_name"
NAME_CLASH = "name_clash"
PADDED = "padded"
REPEATED_ID = "repeated_id"
TOO_LARGE = "too_large"


def render_type_census(t) -> DataFrame:
    """Every stored render type with its challenge and placement counts.

    ``counted_as`` names the profile count a type feeds, NULL when the profile
    counts it only in the placement total.
    """
    per_challenge = (t["challenge_item"].groupBy("challengeId")
                     .agg(F.count(F.lit(1)).alias("n")))
    challenges = t["challenge"].select(F.col("id").alias("challengeId"), "renderType")
    return (challenges.join(per_challenge, "challengeId", "left")
            .groupBy("renderType")
            .agg(F.count(F.lit(1)).alias("n_challenges"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_placements"))
            .select(F.col("renderType").alias("render_type"), "n_challenges",
                    "n_placements",
                    F.when(F.col("renderType").isin(*COUNTED_RENDER_TYPES),
                           F.col("renderType")).alias("counted_as")))


def _orphans(rows: DataFrame, key: str, containers: DataFrame, users: DataFrame,
             kind: str) -> DataFrame:
    per_container = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    found = containers.select(F.col("id").alias("_cid"), F.col("ownerId").alias("_owner"),
                              F.lit(True).alias("_exists"))
    owners = users.select(F.col("id").alias("_uid"), F.lit(True).alias("_is_user"))
    joined = (per_container.join(found, F.col(key) == F.col("_cid"), "left")
              .join(owners, F.col("_owner") == F.col("_uid"), "left"))
    reason = (F.when(F.col("_exists").isNull(), F.lit("no_container"))
              .when(F.col("_is_user").isNull(), F.lit("no_owner")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.lit(kind).alias("kind"), F.col(key).alias("container_id"), "reason",
                    F.when(F.col("reason") == "no_owner", F.col("_owner"))
                    .alias("owner_id"),
                    "n_rows"))


def orphan_content(t) -> DataFrame:
    """Item and placement rows that count for nobody, grouped by container id.

    ``no_container``: the container id is NULL or names no pool or challenge;
    ``no_owner``: the container exists but its owner is NULL or no user.
    """
    users = t["app_user"].select("id")
    pools = _orphans(t["item"].select("poolId"), "poolId", t["pool"], users, "pool")
    challenges = _orphans(t["challenge_item"].select("challengeId"), "challengeId",
                          t["challenge"], users, "challenge")
    return pools.unionByName(challenges)


def exported_item_counts(t, users: DataFrame) -> DataFrame:
    """Number of exported item rows per user id, repeats included.

    Counts only: placements are counted per challenge and drafts per item
    before the joins to owners, so no document text is read.
    """
    revision_ids = t["item_revision"].select(F.col("id").alias("itemRevisionId"))
    live_placements = (t["challenge_item"].select("challengeId", "itemRevisionId")
                       .join(revision_ids, "itemRevisionId", "left_semi")
                       .groupBy("challengeId").agg(F.count(F.lit(1)).alias("n")))
    owned_challenges = (t["challenge"].select(F.col("id").alias("challengeId"),
                                              F.col("ownerId").alias("user_id"))
                        .join(users, "user_id", "left_semi"))
    from_challenges = (live_placements.join(owned_challenges, "challengeId")
                       .select("user_id", "n"))
    drafts = (t["item_revision"].where(F.col("draftItemId").isNotNull())
              .groupBy("draftItemId").agg(F.count(F.lit(1)).alias("n_drafts")))
    per_pool = (t["item"].select(F.col("id").alias("draftItemId"), "poolId")
                .join(drafts, "draftItemId")
                .groupBy("poolId").agg(F.sum("n_drafts").alias("n")))
    owned_pools = (t["pool"].select(F.col("id").alias("poolId"),
                                    F.col("ownerId").alias("user_id"))
                   .join(users, "user_id", "left_semi"))
    from_pools = per_pool.join(owned_pools, "poolId").select("user_id", "n")
    return (from_challenges.unionByName(from_pools)
            .groupBy("user_id").agg(F.sum("n").alias("exported")))


def export_count_gap(t, selected: DataFrame) -> DataFrame:
    """Per selected user: items counted, items exported, and the difference.

    ``selected`` has ``id`` and ``num_items``. The gap is negative when an
    item with several drafts is exported several times.
    """
    users = selected.select(F.col("id").alias("user_id"))
    exported = exported_item_counts(t, users)
    return (selected.select(F.col("id").alias("user_id"),
                            F.col("num_items").alias("counted"))
            .join(exported, "user_id", "left")
            .select("user_id", "counted",
                    F.coalesce(F.col("exported"), F.lit(0)).cast("long").alias("exported"))
            .withColumn("gap", F.col("counted") - F.col("exported")))


def empty_bundles(t, selected: DataFrame) -> DataFrame:
    """Selected users with no exported item; their items.json is ``[]``."""
    gap = export_count_gap(t, selected).where(F.col("exported") == 0)
    names = selected.select(F.col("id").alias("user_id"), "username")
    return names.join(gap.select("user_id"), "user_id", "left_semi")


def draftless_items(t) -> DataFrame:
    """Items no revision drafts: counted in profiles, never exported."""
    drafts = (t["item_revision"].where(F.col("draftItemId").isNotNull())
              .select(F.col("draftItemId").alias("id")))
    return (t["item"].select("id", "poolId", "createdAt")
            .join(drafts, "id", "left_anti")
            .select(F.col("id").alias("item_id"), F.col("poolId").alias("pool_id"),
                    F.col("createdAt").alias("created_at")))


def multi_draft_items(t) -> DataFrame:
    """Items with two or more draft revisions, and those revisions' ids sorted."""
    per_item = (t["item_revision"].where(F.col("draftItemId").isNotNull())
                .groupBy("draftItemId")
                .agg(F.count(F.lit(1)).alias("n_drafts"),
                     F.array_sort(F.collect_list("id")).alias("revision_ids"))
                .where(F.col("n_drafts") >= 2))
    return (t["item"].select(F.col("id").alias("draftItemId"))
            .join(per_item, "draftItemId")
            .select(F.col("draftItemId").alias("item_id"), "n_drafts", "revision_ids"))


def dangling_placements(t) -> DataFrame:
    """Placements whose revision does not exist, by (challenge, revision) pair."""
    revision_ids = t["item_revision"].select(F.col("id").alias("itemRevisionId"))
    challenges = t["challenge"].select(F.col("id").alias("challengeId"),
                                       F.lit(True).alias("_found"))
    return (t["challenge_item"].select("challengeId", "itemRevisionId")
            .join(revision_ids, "itemRevisionId", "left_anti")
            .groupBy("challengeId", "itemRevisionId")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .join(challenges, "challengeId", "left")
            .select("challengeId", "itemRevisionId", "n_rows",
                    F.coalesce(F.col("_found"), F.lit(False)).alias("challenge_exists")))


def tag_name_usage(t) -> DataFrame:
    """Per stored tag name: tags carrying it, pools they were made in, revisions labelled.

    Names are compared as stored, and NULL is one name (matched null-safely).
    """
    tags = t["item_tag"].select(F.col("id").alias("itemTagId"), "normalizedName", "poolId")
    per_name = (tags.groupBy("normalizedName")
                .agg(F.count(F.lit(1)).alias("n_tags"),
                     F.countDistinct("poolId").alias("n_pools")))
    revision_ids = t["item_revision"].select(F.col("id").alias("itemRevisionId"))
    labelled = (t["item_tag_mapping"].select("itemRevisionId", "itemTagId")
                .join(revision_ids, "itemRevisionId", "left_semi")
                .join(tags.select("itemTagId", "normalizedName"), "itemTagId")
                .select(F.col("normalizedName").alias("_name"), "itemRevisionId")
                .distinct()
                .groupBy("_name").agg(F.count(F.lit(1)).alias("n_revisions")))
    return (per_name.join(labelled, per_name["normalizedName"].eqNullSafe(labelled["_name"]),
                          "left")
            .select(F.col("normalizedName").alias("tag_name"), "n_tags", "n_pools",
                    F.coalesce(F.col("n_revisions"), F.lit(0)).cast("long")
                    .alias("n_revisions")))


def tag_name_variants(t) -> DataFrame:
    """Stored tag names that differ only by case or surrounding blanks.

    The export writes tag names as stored, so such variants reach users as
    different tags. One row per folded name (trimmed, lower case) carried by
    two or more distinct stored names: the variants sorted, the number of
    tags carrying them and of pools they were made in. NULL names are left out.
    """
    tags = (t["item_tag"].where(F.col("normalizedName").isNotNull())
            .select("poolId", "normalizedName",
                    F.lower(F.trim("normalizedName")).alias("folded")))
    return (tags.groupBy("folded")
            .agg(F.array_sort(F.collect_set("normalizedName")).alias("variants"),
                 F.count(F.lit(1)).alias("n_tags"),
                 F.countDistinct("poolId").alias("n_pools"))
            .where(F.size("variants") > 1))


def is_bad_name(username: Column) -> Column:
    """A name that cannot be a folder or file name of its own."""
    return (username.isNull() | username.isin("", ".", "..")
            | username.contains("/") | username.contains("\\"))


def is_padded(username: Column) -> Column:
    """Leading or trailing white space (Unicode white space)."""
    return username.rlike(r"(?U)^\s|\s$")


def clash_sizes(users: DataFrame) -> DataFrame:
    """Rows per lower-cased username among ``users``: ``(_lname, n_same)``.

    NULL names clash with nothing. Counts are aggregated map-side, so even a
    name shared by many rows travels as one row per task.
    """
    return (users.select(F.lower("username").alias("_lname"))
            .where(F.col("_lname").isNotNull())
            .groupBy("_lname").agg(F.count(F.lit(1)).alias("n_same")))


def username_audit(t) -> DataFrame:
    """Every username that is unusable, padded, or equal to another ignoring case."""
    users = t["app_user"].select(F.col("id").alias("user_id"), "username")
    sized = (users.withColumn("_lname", F.lower("username"))
             .join(clash_sizes(users), "_lname", "left")
             .withColumn("n_same", F.coalesce(F.col("n_same"), F.lit(1)).cast("long")))
    name = F.col("username")
    reasons = F.array_compact(F.array(
        F.when(is_bad_name(name), F.lit(BAD_NAME)),
        F.when(F.col("n_same") > 1, F.lit(NAME_CLASH)),
        F.when(is_padded(name), F.lit(PADDED))))
    return (sized.select("user_id", "username", "n_same",
                         F.explode(reasons).alias("reason"))
            .select("user_id", "username", "reason", "n_same"))


# Checking SQL (DuckDB).

RENDER_TYPE_CENSUS_SQL = """
SELECT c.renderType AS render_type, COUNT(*)::BIGINT AS n_challenges,
       COALESCE(SUM(p.n), 0)::BIGINT AS n_placements,
       CASE WHEN c.renderType IN ('ASSESSMENT', 'LIVE', 'VIDEO') THEN c.renderType END
           AS counted_as
FROM challenge c
LEFT JOIN (SELECT challengeId, COUNT(*) AS n FROM challenge_item GROUP BY 1) p
       ON p.challengeId = c.id
GROUP BY c.renderType
"""

ORPHAN_CONTENT_SQL = """
WITH pool_rows AS (SELECT poolId AS cid, COUNT(*) AS n FROM item GROUP BY 1),
challenge_rows AS (SELECT challengeId AS cid, COUNT(*) AS n FROM challenge_item GROUP BY 1),
tagged AS (
    SELECT 'pool' AS kind, r.cid, p.id AS found, p.ownerId AS owner,
           u.id AS uid, r.n
    FROM pool_rows r LEFT JOIN pool p ON p.id = r.cid LEFT JOIN app_user u ON u.id = p.ownerId
    UNION ALL
    SELECT 'challenge', r.cid, c.id, c.ownerId, u.id, r.n
    FROM challenge_rows r LEFT JOIN challenge c ON c.id = r.cid
    LEFT JOIN app_user u ON u.id = c.ownerId
)
SELECT kind, cid AS container_id,
       CASE WHEN found IS NULL THEN 'no_container' ELSE 'no_owner' END AS reason,
       CASE WHEN found IS NULL THEN NULL ELSE owner END AS owner_id,
       n::BIGINT AS n_rows
FROM tagged WHERE found IS NULL OR uid IS NULL
"""

DRAFTLESS_ITEMS_SQL = """
SELECT i.id AS item_id, i.poolId AS pool_id, i.createdAt AS created_at
FROM item i
WHERE NOT EXISTS (SELECT 1 FROM item_revision r WHERE r.draftItemId = i.id)
"""

MULTI_DRAFT_ITEMS_SQL = """
SELECT i.id AS item_id, COUNT(*)::BIGINT AS n_drafts, list_sort(list(r.id)) AS revision_ids
FROM item i JOIN item_revision r ON r.draftItemId = i.id
GROUP BY i.id HAVING COUNT(*) >= 2
"""

DANGLING_PLACEMENTS_SQL = """
SELECT ci.challengeId, ci.itemRevisionId, COUNT(*)::BIGINT AS n_rows,
       bool_or(c.id IS NOT NULL) AS challenge_exists
FROM challenge_item ci LEFT JOIN challenge c ON c.id = ci.challengeId
WHERE ci.itemRevisionId NOT IN (SELECT id FROM item_revision)
GROUP BY ci.challengeId, ci.itemRevisionId
"""

TAG_NAME_USAGE_SQL = """
WITH per_name AS (
    SELECT normalizedName, COUNT(*)::BIGINT AS n_tags, COUNT(DISTINCT poolId)::BIGINT AS n_pools
    FROM item_tag GROUP BY normalizedName
),
labelled AS (
    SELECT t.normalizedName, COUNT(DISTINCT m.itemRevisionId)::BIGINT AS n_revisions
    FROM item_tag_mapping m JOIN item_tag t ON t.id = m.itemTagId
    WHERE m.itemRevisionId IN (SELECT id FROM item_revision)
    GROUP BY t.normalizedName
)
SELECT p.normalizedName AS tag_name, p.n_tags, p.n_pools,
       COALESCE(l.n_revisions, 0)::BIGINT AS n_revisions
FROM per_name p LEFT JOIN labelled l ON l.normalizedName IS NOT DISTINCT FROM p.normalizedName
"""

TAG_NAME_VARIANTS_SQL = """
SELECT lower(trim(normalizedName)) AS folded,
       list_sort(list(DISTINCT normalizedName)) AS variants, COUNT(*)::BIGINT AS n_tags,
       COUNT(DISTINCT poolId)::BIGINT AS n_pools
FROM item_tag
WHERE normalizedName IS NOT NULL
GROUP BY 1
HAVING COUNT(DISTINCT normalizedName) > 1
"""

USERNAME_AUDIT_SQL = """
WITH groups AS (
    SELECT lower(username) AS l, COUNT(*) AS n FROM app_user
    WHERE username IS NOT NULL GROUP BY 1
),
sized AS (
    SELECT u.id AS user_id, u.username, COALESCE(g.n, 1)::BIGINT AS n_same
    FROM app_user u LEFT JOIN groups g ON g.l = lower(u.username)
),
reasons AS (
    SELECT user_id, username, 'bad_name' AS reason, n_same FROM sized
    WHERE username IS NULL OR username IN ('', '.', '..')
       OR contains(username, '/') OR contains(username, '\\')
    UNION ALL
    SELECT user_id, username, 'name_clash', n_same FROM sized WHERE n_same > 1
    UNION ALL
    SELECT user_id, username, 'padded', n_same FROM sized
    WHERE regexp_matches(username, '^\\s|\\s$')
)
SELECT user_id, username, reason, n_same FROM reasons
"""
