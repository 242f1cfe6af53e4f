"""Deliver the content of users whom the export skips: safe archive names, large bundles in parts.

The archives go to ``<out>-skipped``, beside an export into ``out``, which is not touched.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerpack.config import MAX_BUNDLE_BYTES
from ownerpack.functions.links import file_name_of
from ownerpack.operators import assets as A
from ownerpack.operators.audit import REPEATED_ID
from ownerpack.plans import sinks
from ownerpack.plans.export import ExportPlan, bundle_parts, bundle_size_check, export_preflight, store_linked_images
from ownerpack.session import reliable_checkpoint, shared_scratch, ship_package

# Characters of the old username that a new archive name starts with, at most.
_READABLE = 40


@dataclass
class Parts:
    """What the bundle writer reads of an export plan, with one bundle for each part of a user's content."""

    users: DataFrame
    facts: DataFrame
    metadata_json: DataFrame
    assets: DataFrame
    asset_sizes: DataFrame
    prefix: str

    @property
    def distinct_assets(self) -> DataFrame:
        return A.distinct_assets(A.references_from_links(self.facts, self.prefix))


def archive_name(user_id: str = "user_id", username: str = "username"):
    """A name of lower-case letters, digits, ``-`` and ``_``: what is usable of the username, then a digest of the id."""
    readable = F.substring(F.regexp_replace(F.lower(username), "[^a-z0-9_]", ""), 1, _READABLE)
    return F.concat_ws("-", F.nullif(readable, F.lit("")), F.sha1(F.encode(user_id, "UTF-8")))


def _fill_parts(limit: int):
    """Number the parts of each user's items, given in order, so that each part stays within ``limit`` bytes.

    A part ends where the next item's text and those of its images that the part
    lacks would not fit. Only the image names of the current part are held.
    """
    def run(batches):
        user, part, size, held = None, 0, 0, set()
        for batch in batches:
            numbers = []
            for owner, text, images in zip(*(batch.column(c).to_pylist() for c in ("user_id", "text_bytes", "images"))):
                images = {i["file_name"]: i["size"] for i in images or ()}
                added = text + sum(n for name, n in images.items() if name not in held)
                if owner != user:
                    user, part, size, held = owner, 1, 0, set()
                    added = text + sum(images.values())
                elif size + added > limit:
                    part, size, held = part + 1, 0, set()
                    added = text + sum(images.values())
                size += added
                held |= images.keys()
                numbers.append(part)
            yield pa.RecordBatch.from_arrays([batch.column("item_no"), pa.array(numbers, pa.int64())], ["item_no", "part_no"])

    return run


def _in_parts(facts: DataFrame, sizes: DataFrame, limit: int, prefix: str) -> DataFrame:
    """``facts`` of users with too much content, with the number of the part (``part_no``) that each item goes to."""
    path = shared_scratch(facts.sparkSession, "large-bundles")
    facts.withColumn("item_no", F.monotonically_increasing_id()).write.parquet(path)
    facts = facts.sparkSession.read.parquet(path)
    images = (facts.select("item_no", F.explode("urls").alias("url")).select("item_no", file_name_of(F.col("url"), prefix).alias("file_name"))
              .distinct().join(sizes, "file_name").groupBy("item_no").agg(F.collect_list(F.struct("file_name", "size")).alias("images")))
    numbered = (facts.select("item_no", "user_id", "source_rank", "context", "item_id", "text_bytes").join(images, "item_no", "left")
                .repartition("user_id").sortWithinPartitions("user_id", "source_rank", "context", "item_id")
                .mapInArrow(_fill_parts(limit), "item_no long, part_no long"))
    return facts.join(numbered, "item_no").drop("item_no")


def export_skipped(spark: SparkSession, plan: ExportPlan, out: str, max_bundle_bytes: int = MAX_BUNDLE_BYTES) -> DataFrame:
    """Write the archives of all users whom an export of ``plan`` skips; one row per user.

    user_id, username, archive, n_items, n_images, n_missing and n_parts. The
    archive is ``zipped/<archive>.zip``; content above ``max_bundle_bytes`` is
    stored as ``zipped/<archive>-<part>.zip``, each with the profile and with the
    images that its items link. Only an item that is too large by itself makes a
    larger part. Names depend on ids and usernames alone, so a repeated run gives
    the same files. Users whose id is repeated are left out: their content cannot
    be told apart. The rows are also written as the run's table ``skipped``.
    """
    ship_package(spark)
    plan.materialise()
    sizes = reliable_checkpoint(bundle_size_check(plan, max_bundle_bytes))
    reasons = export_preflight(plan, sizes).groupBy("user_id").agg(F.array_contains(F.collect_set("reason"), REPEATED_ID).alias("repeated"))
    skipped = reliable_checkpoint(reasons.filter("not repeated").select(F.col("user_id").alias("id")))
    plan = plan.restrict(skipped)
    large = sizes.filter("too_large").select("user_id")
    split = _in_parts(plan.facts.join(large, "user_id", "left_semi"), plan.asset_sizes, max_bundle_bytes, plan.prefix)
    path = shared_scratch(spark, "skipped-items")
    plan.facts.join(large, "user_id", "left_anti").withColumn("part_no", F.lit(1).cast("long")).unionByName(split).write.parquet(path)
    facts = spark.read.parquet(path)

    users = plan.users.select("user_id", "username", archive_name().alias("archive"))
    n_parts = facts.groupBy("user_id").agg(F.max("part_no").alias("n_parts"))
    users = reliable_checkpoint(users.join(n_parts, "user_id", "left").fillna(1, ["n_parts"]))

    def part_id(part_no):
        return F.concat_ws("/", "user_id", part_no)

    parts = users.withColumn("part_no", F.explode(F.sequence(F.lit(1).cast("long"), "n_parts")))
    file_name = F.when(F.col("n_parts") > 1, F.concat_ws("-", "archive", "part_no")).otherwise(F.col("archive"))
    bundles = Parts(parts.select(part_id("part_no").alias("user_id"), file_name.alias("username")),
                    facts.withColumn("user_id", part_id("part_no")).drop("part_no"),
                    plan.metadata_json.join(parts.select("user_id", "part_no"), "user_id").select(part_id("part_no").alias("user_id"), "json"),
                    plan.assets, plan.asset_sizes, plan.prefix)
    layout = sinks.Layout(f"{out.rstrip('/')}-skipped", sinks.new_run_id())
    stored = store_linked_images(bundles, layout, write_tree=False)
    (sinks.write_bundles(bundle_parts(bundles, stored), layout, write_tree=False, write_zip=True)
     .drop("archive").write.parquet(layout.table("written")))
    sinks.remove_staging(layout)

    missing = plan.missing_assets.groupBy("user_id").agg(F.count("*").alias("n_missing"))
    (users.join(sizes.select("user_id", "n_items", "n_images"), "user_id").join(missing, "user_id", "left").fillna(0, ["n_missing"])
     .select("user_id", "username", "archive", "n_items", "n_images", "n_missing", "n_parts").write.parquet(layout.table("skipped")))
    return spark.read.parquet(layout.table("skipped"))
