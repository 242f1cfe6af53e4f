"""JSON text of the bundle files, built from Spark expressions.

``to_json`` applies one NULL policy to a whole struct, but an exported item
omits only ``explanation_doc`` when it is NULL and writes every other NULL as
``null``; so each item is serialised with NULL fields kept, choosing between
two structs by whether ``explanation_doc`` is NULL. The profile file is
indented, which ``to_json``'s ``pretty`` option lays out differently
(``"a" : 1``), so it fills a fixed template with JSON-encoded values.
Non-ASCII characters are written as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownerpack.session import spread

_KEEP_NULLS = {"ignoreNullFields": "false"}


def json_string(value: Column) -> Column:
    """A JSON string literal for ``value``, or ``null`` when it is NULL."""
    # A one-element array is serialised and its brackets removed: "[...]".
    wrapped = F.to_json(F.array(value.cast("string")), _KEEP_NULLS)
    return F.substring(wrapped, F.lit(2), F.length(wrapped) - F.lit(2))


def item_json(user_id="user_id", context="context", item_id="item_id",
              item_title="item_title", item_doc="item_doc",
              explanation_doc="explanation_doc", tags="tags") -> Column:
    """One exported item as a compact JSON object, keys in export order."""
    head = [F.col(user_id).alias("user_id"), F.col(context).alias("context"),
            F.col(item_id).alias("item_id"), F.col(item_title).alias("item_title"),
            F.col(item_doc).alias("item_doc")]
    tail = [F.col(tags).alias("tags")]
    with_doc = F.struct(*head, F.col(explanation_doc).alias("explanation_doc"), *tail)
    without_doc = F.struct(*head, *tail)
    return F.when(F.col(explanation_doc).isNull(), F.to_json(without_doc, _KEEP_NULLS)) \
        .otherwise(F.to_json(with_doc, _KEEP_NULLS))


def items_json(users: DataFrame, items: DataFrame, user_key: str = "id") -> DataFrame:
    """items.json per user: one compact JSON array of the user's items.

    Challenge items come before pool items (``source_rank``); within each
    group items are ordered by context and revision id so that output does
    not depend on partitioning. A user with no items gets ``[]``.
    """
    return collect_items_json(users, items.withColumn("json", item_json()), user_key)


def collect_items_json(users: DataFrame, serialised: DataFrame,
                       user_key: str = "id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Join each user's serialised items (column ``json``) into one array: user_id, ``keep``, json.

    ``keep`` names further columns of ``users``. Users and items meet row by row, before the
    grouping, so that no join or sort has to hold a finished array, which can be very long.
    """
    per_item = serialised.select(
        "user_id", F.lit(None).alias("user"),
        F.struct(F.col("source_rank").alias("r"), F.col("context").alias("c"),
                 F.col("item_id").alias("i"), F.col("json").alias("j")).alias("e"))
    owners = users.select(F.col(user_key).alias("user_id"), F.struct(F.lit(True).alias("found"), *keep).alias("user"))
    items = F.transform(F.array_sort(F.collect_list("e")), lambda e: e["j"])
    return (spread(owners.unionByName(per_item, allowMissingColumns=True), "user_id").groupBy("user_id")
            .agg(F.collect_list("user").alias("users"),
                 F.concat(F.lit("["), F.array_join(items, ","), F.lit("]")).alias("json"))
            .select("user_id", F.explode("users").alias("user"), "json")
            .select("user_id", *[F.col("user")[c].alias(c) for c in keep], "json"))


def require_fitting_values(serialised: DataFrame, limit: int) -> None:
    """Raise an error that names users whose items cannot be one value of ``limit`` bytes.

    Only sums are computed. Without this, the grouping itself would fail, and
    not say for whom.
    """
    size = sum(F.coalesce(F.octet_length(c), F.lit(0)).cast("long") for c in ("json", "context", "item_id"))
    large = serialised.groupBy("user_id").agg(F.sum(size).alias("size")).filter(F.col("size") > limit)
    named = large.orderBy(F.desc("size"), "user_id").limit(20).collect()
    if named:
        users = ", ".join(f"{r.user_id} ({r.size:,} bytes)" for r in named)
        raise ValueError(f"items of these users exceed {limit:,} bytes and cannot be one value: {users}"
                         + (f" and {large.count() - len(named)} more" if len(named) == 20 else ""))


METADATA_TEMPLATE = "\n".join([
    "{",
    '  "id": %s,',
    '  "username": %s,',
    '  "email": %s,',
    '  "googleEmail": %s,',
    '  "itemCounts": {',
    '    "all": %d,',
    '    "poolItems": %d,',
    '    "challengeItems": %d,',
    '    "assessmentItems": %d,',
    '    "liveItems": %d,',
    '    "videoItems": %d',
    "  },",
    '  "recentItemCount": %d',
    "}",
])


def metadata_json(profiles: DataFrame) -> DataFrame:
    """metadata.json per user: the profile with two-space indentation.

    No trailing newline; NULL strings are written as ``null``.
    """
    c = F.col("itemCounts")
    return profiles.select(
        F.col("id").alias("user_id"),
        F.format_string(METADATA_TEMPLATE,
                        json_string(F.col("id")), json_string(F.col("username")),
                        json_string(F.col("email")), json_string(F.col("googleEmail")),
                        c["all"], c["poolItems"], c["challengeItems"],
                        c["assessmentItems"], c["liveItems"], c["videoItems"],
                        F.col("recentItemCount")).alias("json"))
