"""Images linked by exported items: find, deduplicate, resolve and report them.

Image bytes are never broadcast: only names and lengths travel to the joins
that do not need the content, and the content column is read only by the
join that pairs each referenced name with its bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerpack.config import ASSET_URL_PREFIX
from ownerpack.functions.links import file_name_of, item_search_text, links_in

# lgConfigK of the HLL sketch used for cheap distinct counts: about 1.6%
# standard error at large counts and exact at small ones.
SKETCH_LG_K = 12

# Bytes of one image's copies that a task produces at most, about.
TASK_BYTES = 128 << 20


def asset_references(items: DataFrame, prefix: str = ASSET_URL_PREFIX) -> DataFrame:
    """Every link occurrence in every item row: ``(user_id, url, file_name)``.

    An item exported twice yields its links twice.
    """
    return (items.select("user_id",
                         F.explode(links_in(item_search_text(), prefix)).alias("url"))
            .withColumn("file_name", file_name_of(F.col("url"), prefix)))


def references_from_links(rows: DataFrame, prefix: str = ASSET_URL_PREFIX) -> DataFrame:
    """Link occurrences from rows that already hold their links (column ``urls``)."""
    return (rows.select("user_id", F.explode("urls").alias("url"))
            .withColumn("file_name", file_name_of(F.col("url"), prefix)))


def missing_asset_sources(rows: DataFrame, assets: DataFrame,
                          prefix: str = ASSET_URL_PREFIX) -> DataFrame:
    """Where each missing image is linked from, so the source text can be fixed.

    ``rows`` are per-item rows with ``user_id``, ``context``, ``item_id`` and
    their links (``urls``). One row per (user, missing name, context, item)
    with the number of link occurrences there; an item exported twice counts
    twice.
    """
    refs = (rows.select("user_id", "context", "item_id", F.explode("urls").alias("url"))
            .withColumn("file_name", file_name_of(F.col("url"), prefix)))
    return (refs.join(asset_names(assets), "file_name", "left_anti")
            .groupBy("user_id", "file_name", "context", "item_id")
            .agg(F.count(F.lit(1)).alias("n_links")))


def distinct_assets(refs: DataFrame) -> DataFrame:
    """One row per (user, file name) with the number of link occurrences.

    Names differing only in case are different files.
    """
    return refs.groupBy("user_id", "file_name").agg(F.count(F.lit(1)).alias("n_links"))


def asset_names(assets: DataFrame) -> DataFrame:
    """Stored file names only; the content column is not read."""
    return assets.select("file_name")


def with_contents(pairs: DataFrame, assets: DataFrame, sizes: DataFrame | None = None,
                  task_bytes: int = TASK_BYTES) -> DataFrame:
    """Add the stored bytes (``content``) of each row's ``file_name``; other names give no row.

    ``pairs`` has one row per ``user_id`` and name. An image that many users
    link is copied into several parts of the join, each with its share of the
    users, so that no task produces much more than ``task_bytes`` of it.
    """
    if sizes is None:
        sizes = assets.select("file_name", F.length("content").cast("long").alias("size"))
    parts = (pairs.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_users")).join(sizes, "file_name")
             .select("file_name", F.ceil(F.col("n_users") * F.col("size") / task_bytes).cast("int").alias("parts"))
             .filter("parts > 1"))
    users = (pairs.join(parts, "file_name", "left")
             .withColumn("part", F.coalesce(F.pmod(F.xxhash64("user_id"), "parts").cast("int"), F.lit(0))).drop("parts"))
    copies = (assets.select("file_name", "content").join(parts, "file_name", "left")
              .select("file_name", "content", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")))
    return users.join(copies, ["file_name", "part"]).drop("part")


def resolved_assets(distinct: DataFrame, assets: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Pair each (user, name) with the stored bytes of that exact name."""
    return (with_contents(distinct.select("user_id", "file_name"), assets, sizes)
            .select("user_id", "file_name", "content",
                    F.length("content").cast("long").alias("n_bytes")))


def missing_assets(distinct: DataFrame, assets: DataFrame,
                   users: DataFrame | None = None) -> DataFrame:
    """(user, name) pairs whose name is not stored; the export skips them."""
    missing = distinct.select("user_id", "file_name").join(
        asset_names(assets), "file_name", "left_anti")
    if users is None:
        return missing.select("user_id", "file_name")
    names = users.select(F.col("id").alias("user_id"), "username")
    return missing.join(names, "user_id").select("user_id", "username", "file_name")


def unreferenced_assets(distinct: DataFrame, assets: DataFrame) -> DataFrame:
    """Stored images that no selected user links: candidates for cleanup."""
    linked = distinct.select("file_name").distinct()
    return (assets.select("file_name", F.length("content").cast("long").alias("n_bytes"))
            .join(linked, "file_name", "left_anti"))


def asset_fanout(distinct: DataFrame, assets: DataFrame) -> DataFrame:
    """Per stored image: how many bundles copy it and the bytes copied.

    Users are counted per name before the join, so the join sees one row per
    name and only the content length crosses it.
    """
    per_name = distinct.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_users"))
    sizes = assets.select("file_name", F.length("content").cast("long").alias("size"))
    return (per_name.join(sizes, "file_name")
            .select("file_name", "n_users",
                    (F.col("n_users") * F.col("size")).alias("copied_bytes")))


def approx_distinct_assets(refs: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct file names per user from HLL sketches.

    Sketches are built map-side and merged, so no (user, name) pair set is
    shuffled; estimates are exact for small counts.
    """
    return (refs.groupBy("user_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("file_name", lg_k))
                 .cast("double").alias("n_files")))


# Checking SQL (DuckDB). The link pattern is the same regular expression.

def links_cte(keys: str = "") -> str:
    """Selected users' link occurrences (``refs``) and (user, name) pairs (``pairs``).

    ``keys`` lists extra item columns to keep on each occurrence, e.g.
    ``"context, item_id, "``.
    """
    from ownerpack.config import ASSET_URL_PREFIX as prefix
    from ownerpack.functions.links import link_pattern
    from ownerpack.operators.counts import SELECTED_USERS_CTE
    from ownerpack.operators.items import EXPORT_ITEMS_CTE
    pattern = link_pattern(prefix).replace("'", "''")
    return ("WITH " + SELECTED_USERS_CTE + ", " + EXPORT_ITEMS_CTE + f""",
refs AS (
    SELECT user_id, {keys}url, substr(url, {len(prefix) + 1}) AS file_name
    FROM (SELECT user_id, {keys}
                 unnest(regexp_extract_all(
                     concat_ws(' ', context, item_id, item_title, item_doc,
                               explanation_doc, array_to_string(tags, ' ')),
                     '{pattern}')) AS url
          FROM items)
),
pairs AS (
    SELECT user_id, file_name, COUNT(*)::BIGINT AS n_links FROM refs
    GROUP BY user_id, file_name
)""")


ASSET_REFERENCES_SQL = links_cte() + "\nSELECT user_id, url, file_name FROM refs\n"

DISTINCT_ASSETS_SQL = links_cte() + "\nSELECT user_id, file_name, n_links FROM pairs\n"

RESOLVED_ASSETS_SQL = links_cte() + """
SELECT p.user_id, p.file_name, a.content, octet_length(a.content)::BIGINT AS n_bytes
FROM pairs p JOIN assets a ON a.file_name = p.file_name
"""

MISSING_ASSETS_SQL = links_cte() + """
SELECT p.user_id, s.username, p.file_name
FROM pairs p JOIN selected s ON s.id = p.user_id
WHERE p.file_name NOT IN (SELECT file_name FROM assets)
"""

UNREFERENCED_ASSETS_SQL = links_cte() + """
SELECT a.file_name, octet_length(a.content)::BIGINT AS n_bytes
FROM assets a WHERE a.file_name NOT IN (SELECT file_name FROM pairs)
"""

MISSING_ASSET_SOURCES_SQL = links_cte("context, item_id, ") + """
SELECT user_id, file_name, context, item_id, COUNT(*)::BIGINT AS n_links
FROM refs WHERE file_name NOT IN (SELECT file_name FROM assets)
GROUP BY user_id, file_name, context, item_id
"""

ASSET_FANOUT_SQL = links_cte() + """
SELECT a.file_name, COUNT(*)::BIGINT AS n_users,
       (COUNT(*) * octet_length(a.content))::BIGINT AS copied_bytes
FROM pairs p JOIN assets a ON a.file_name = p.file_name
GROUP BY a.file_name, a.content
"""
