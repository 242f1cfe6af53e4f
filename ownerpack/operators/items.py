"""Assemble users' exported items: challenge placements and pool drafts, with tags.

A user reaches a revision on two paths::

    app_user <-ownerId- challenge <-challengeId- challenge_item -itemRevisionId-> item_revision
    app_user <-ownerId- pool      <-poolId------ item           <-draftItemId---- item_revision

and tags hang off the revision (``item_tag_mapping`` -> ``item_tag``). Every
function here covers all requested users at once; restricting to some users
is a semi-join applied to the small container tables first, so the big
placement and item tables are filtered by a join rather than scanned per user.

For the export, both paths are first resolved on ids alone, and the
revision text with its tags is joined once to their union: the documents,
the widest columns of the snapshot, cross a single shuffle, and the tag
aggregate is already partitioned by revision id for that join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerpack.operators.counts import SELECTED_USERS_CTE

ITEM_COLUMNS = ("user_id", "context", "item_id", "item_title", "item_doc",
                "explanation_doc")
CHALLENGE_SOURCE = "challenge"
POOL_SOURCE = "pool"


def owner_filter(users: DataFrame, owners, column: str = "id") -> DataFrame:
    """Keep the rows of ``users`` whose ``column`` is one of ``owners``.

    ``owners`` is a list of ids (pushed to the scan as an IN filter) or a
    DataFrame whose first column holds ids (a left semi-join, so repeats in
    it change nothing). ``None`` keeps every row.
    """
    if owners is None:
        return users
    if isinstance(owners, DataFrame):
        ids = owners.select(F.col(owners.columns[0]).alias("_owner"))
        return users.join(ids, F.col(column) == F.col("_owner"), "left_semi")
    ids = list(owners) if isinstance(owners, Iterable) and not isinstance(owners, str) else [owners]
    return users.where(F.col(column).isin(ids))


def _names_list(name_col: str = "normalizedName"):
    # collect_list drops NULL values, so each name is wrapped in a struct to
    # keep NULL names as NULL elements; the list is then sorted, NULLs last.
    return F.array_sort(F.transform(F.collect_list(F.struct(F.col(name_col).alias("n"))),
                                    lambda s: s["n"]))


def mapping_tags(t) -> DataFrame:
    """Tag names per revision id over all mappings whose tag exists.

    One row per ``itemRevisionId`` with a matching tag; a repeated mapping
    gives its name twice and dangling tag ids drop out.
    """
    tags = t["item_tag"].select(F.col("id").alias("itemTagId"), "normalizedName")
    return (t["item_tag_mapping"].select("itemRevisionId", "itemTagId")
            .join(tags, "itemTagId")
            .groupBy("itemRevisionId").agg(_names_list().alias("tags")))


def revision_tags(t) -> DataFrame:
    """Tag names per existing revision: ``(item_id, tags)``."""
    revisions = t["item_revision"].select(F.col("id").alias("itemRevisionId"))
    return (mapping_tags(t).join(revisions, "itemRevisionId", "left_semi")
            .select(F.col("itemRevisionId").alias("item_id"), "tags"))


def attach_tags(items: DataFrame, tags: DataFrame, key: str = "item_id") -> DataFrame:
    """Add the tag list of each row's revision; untagged revisions get NULL."""
    return items.join(tags.withColumnRenamed("item_id", key), key, "left")


def tagged_revisions(t) -> DataFrame:
    """Every revision with its export fields and tag list (NULL when untagged)."""
    tags = mapping_tags(t).withColumnRenamed("itemRevisionId", "item_id")
    revisions = t["item_revision"].select(
        F.col("id").alias("item_id"), "draftItemId",
        F.col("title").alias("item_title"), F.col("itemDoc").alias("item_doc"),
        F.col("explanationDoc").alias("explanation_doc"))
    return revisions.join(tags, "item_id", "left")


def _users(t, owners) -> DataFrame:
    return owner_filter(t["app_user"].select("id"), owners).select(
        F.col("id").alias("user_id"))


def _revision_fields(t) -> DataFrame:
    return t["item_revision"].select(
        F.col("id").alias("item_id"), F.col("title").alias("item_title"),
        F.col("itemDoc").alias("item_doc"), F.col("explanationDoc").alias("explanation_doc"))


def challenge_items(t, owners=None) -> DataFrame:
    """One row per placement of an existing revision in a challenge a user owns.

    Repeated placement rows give repeated output rows; placements whose
    revision is missing and challenges owned by no user give nothing.
    """
    keys = _challenge_keys(t, _users(t, owners))
    return keys.join(_revision_fields(t), "item_id").select(*ITEM_COLUMNS)


def pool_items(t, owners=None) -> DataFrame:
    """One row per draft revision of an item in a pool a user owns.

    An item with no draft gives nothing; one with two drafts gives two rows.
    """
    keys = _pool_keys(t, _users(t, owners))
    return keys.join(_revision_fields(t), "item_id").select(*ITEM_COLUMNS)


def _challenge_keys(t, users: DataFrame) -> DataFrame:
    owned = (t["challenge"].select(F.col("id").alias("challengeId"), "ownerId",
                                   F.col("title").alias("context"))
             .join(users, F.col("ownerId") == F.col("user_id")).drop("ownerId"))
    return (t["challenge_item"].select("challengeId", "itemRevisionId")
            .join(owned, "challengeId")
            .select("user_id", "context", F.col("itemRevisionId").alias("item_id"),
                    F.lit(CHALLENGE_SOURCE).alias("source"), F.lit(0).alias("source_rank")))


def _pool_keys(t, users: DataFrame) -> DataFrame:
    owned = (t["pool"].select(F.col("id").alias("poolId"), "ownerId",
                              F.col("title").alias("context"))
             .join(users, F.col("ownerId") == F.col("user_id")).drop("ownerId"))
    drafts = (t["item_revision"].where(F.col("draftItemId").isNotNull())
              .select(F.col("id").alias("item_id"), "draftItemId"))
    return (t["item"].select(F.col("id").alias("draftItemId"), "poolId")
            .join(owned, "poolId")
            .join(drafts, "draftItemId")
            .select("user_id", "context", "item_id",
                    F.lit(POOL_SOURCE).alias("source"), F.lit(1).alias("source_rank")))


def user_items(t, owners=None) -> DataFrame:
    """Tagged items of the given users (all users by default), both paths.

    Challenge items and pool items are concatenated with repeats kept;
    ``source`` tells the path and ``source_rank`` (0 for challenges, 1 for
    pools) is the order the export writes them in.

    Both paths are first resolved on ids alone (the pool path reads only the
    revision's id and draft id), and the revision text and tags are joined
    once, to the union: the documents, the widest columns of the snapshot,
    cross one shuffle.
    """
    users = _users(t, owners)
    keys = _challenge_keys(t, users).unionByName(_pool_keys(t, users))
    revisions = tagged_revisions(t).drop("draftItemId")
    return (keys.join(revisions, "item_id")
            .select(*ITEM_COLUMNS, "tags", "source", "source_rank"))


def all_items(challenge_rows: DataFrame, pool_rows: DataFrame) -> DataFrame:
    """Concatenate challenge items and pool items, repeats kept, challenges first.

    ``source_rank`` (0 or 1) records the order; ``source`` names the path.
    """
    return (challenge_rows.withColumn("source", F.lit(CHALLENGE_SOURCE))
            .withColumn("source_rank", F.lit(0))
            .unionByName(pool_rows.withColumn("source", F.lit(POOL_SOURCE))
                         .withColumn("source_rank", F.lit(1))))


def item_record(items: DataFrame) -> DataFrame:
    """The exported item shape, in items.json key order."""
    return items.select(*ITEM_COLUMNS, "tags")


def owner_items(t, owners) -> DataFrame:
    """Tagged items of a given set of user ids, as the export builds them."""
    return user_items(t, owners).select(*ITEM_COLUMNS, "tags", "source")


def export_items(t, selected_ids: DataFrame) -> DataFrame:
    """Tagged items of the selected users, with the ordering rank the export uses."""
    return user_items(t, selected_ids)


def pool_tags(t, limit: int = 10) -> DataFrame:
    """Tag names created in each pool, for up to ``limit`` pools.

    Which pools is open. They are picked by id first, so that only their tags
    are gathered.
    """
    tags = t["item_tag"].select("poolId", "normalizedName")
    pools = t["pool"].select(F.col("id").alias("poolId"))
    chosen = tags.select("poolId").distinct().join(pools, "poolId", "left_semi").limit(limit)
    return (tags.join(chosen, "poolId", "left_semi")
            .groupBy("poolId").agg(_names_list().alias("tags"))
            .select(F.col("poolId").alias("id"), "tags"))


# Checking SQL (DuckDB). Tag lists are sorted with NULLs last, as the jobs
# sort them.

REVISION_TAG_LISTS_CTE = """
tag_lists AS (
    SELECT m.itemRevisionId AS id,
           list_sort(list(t.normalizedName), 'ASC', 'NULLS LAST') AS tags
    FROM item_tag_mapping m JOIN item_tag t ON m.itemTagId = t.id
    GROUP BY m.itemRevisionId
)"""

CHALLENGE_ITEMS_SQL = """
SELECT u.id AS user_id, c.title AS context, r.id AS item_id, r.title AS item_title,
       r.itemDoc AS item_doc, r.explanationDoc AS explanation_doc
FROM app_user u JOIN challenge c ON c.ownerId = u.id
JOIN challenge_item ci ON ci.challengeId = c.id
JOIN item_revision r ON r.id = ci.itemRevisionId
"""

POOL_ITEMS_SQL = """
SELECT u.id AS user_id, p.title AS context, r.id AS item_id, r.title AS item_title,
       r.itemDoc AS item_doc, r.explanationDoc AS explanation_doc
FROM app_user u JOIN pool p ON p.ownerId = u.id
JOIN item i ON i.poolId = p.id
JOIN item_revision r ON r.draftItemId = i.id
"""


def _items_cte(users: str) -> str:
    """Tagged items of the users in relation ``users(id)``, both paths."""
    return REVISION_TAG_LISTS_CTE + f""",
items AS (
    SELECT u.id AS user_id, c.title AS context, r.id AS item_id, r.title AS item_title,
           r.itemDoc AS item_doc, r.explanationDoc AS explanation_doc, tl.tags,
           'challenge' AS source
    FROM {users} u JOIN challenge c ON c.ownerId = u.id
    JOIN challenge_item ci ON ci.challengeId = c.id
    JOIN item_revision r ON r.id = ci.itemRevisionId
    LEFT JOIN tag_lists tl ON tl.id = r.id
    UNION ALL
    SELECT u.id, p.title, r.id, r.title, r.itemDoc, r.explanationDoc, tl.tags, 'pool'
    FROM {users} u JOIN pool p ON p.ownerId = u.id
    JOIN item i ON i.poolId = p.id
    JOIN item_revision r ON r.draftItemId = i.id
    LEFT JOIN tag_lists tl ON tl.id = r.id
)"""


USER_ITEMS_SQL = "WITH " + _items_cte("app_user") + """
SELECT user_id, context, item_id, item_title, item_doc, explanation_doc, tags, source
FROM items
"""

# Tagged items of the selected users, as the export writes them.
EXPORT_ITEMS_CTE = _items_cte("selected")

OWNER_ITEMS_OF_CHALLENGE_OWNERS_SQL = (
    "WITH owners AS (SELECT DISTINCT u.id FROM app_user u "
    "JOIN challenge c ON c.ownerId = u.id), "
    + _items_cte("owners") + """
SELECT user_id, context, item_id, item_title, item_doc, explanation_doc, tags, source
FROM items
""")

REVISION_TAGS_SQL = "WITH " + REVISION_TAG_LISTS_CTE + """
SELECT tl.id AS item_id, tl.tags
FROM tag_lists tl WHERE tl.id IN (SELECT id FROM item_revision)
"""

EXPORT_ITEMS_SQL = "WITH " + SELECTED_USERS_CTE + ", " + EXPORT_ITEMS_CTE + """
SELECT user_id, context, item_id, item_title, item_doc, explanation_doc, tags
FROM items
"""
