"""Ready-to-run jobs: each takes a session and a snapshot root and returns a DataFrame.

The snapshot root holds one Parquet file or folder per table
(``{root}/{table}.parquet``); pass ``layout`` for other layouts. Jobs that
write files take an output root ``out``; without one they write to a fresh
folder under the session's checkpoint directory, which every executor shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerpack.config import ASSET_URL_PREFIX, RECENT_CUTOFF, SELECTION_THRESHOLD
from ownerpack.operators import assets as A
from ownerpack.operators import audit, counts, items, profiles
from ownerpack.plans import export as X
from ownerpack.plans import question_bank, retirement, sinks, skipped, verify
from ownerpack.session import reliable_checkpoint, shared_scratch
from ownerpack.sources import archives
from ownerpack.sources import assets as S
from ownerpack.sources.snapshot import EXPORT_LAYOUT, FLAT_LAYOUT, snapshot_catalog
from ownerpack.sources.snapshot import snapshot_load as _snapshot_load

ITEM_OUT = ("user_id", "context", "item_id", "item_title", "item_doc",
            "explanation_doc")


def load(spark: SparkSession, root: str, layout: str = FLAT_LAYOUT):
    """The snapshot under ``root``; each table is read when a job first uses it."""
    return snapshot_catalog(spark, root, layout=layout, register=False, lazy=True)


def plan_for(spark: SparkSession, root: str, more_than: int = SELECTION_THRESHOLD,
             cutoff=RECENT_CUTOFF, prefix: str = ASSET_URL_PREFIX,
             layout: str = FLAT_LAYOUT) -> X.ExportPlan:
    """The export plan over ``root`` with the selection computed once."""
    plan = X.ExportPlan(load(spark, root, layout), more_than, cutoff, prefix)
    return plan.materialise_selection()


def _selected(t, more_than):
    return reliable_checkpoint(counts.selected_counts(t, more_than))


# Sources ---------------------------------------------------------------

def snapshot_load(spark, root, layout=FLAT_LAYOUT) -> DataFrame:
    """Read and register every snapshot table; one row per table with its row and column counts."""
    return _snapshot_load(spark, root, layout=layout)


def asset_scan(spark, root, layout=FLAT_LAYOUT) -> DataFrame:
    """Every stored image with its bytes and size, empty files and any name included."""
    return S.asset_scan(load(spark, root, layout)["assets"])


# Counts and profiles ------------------------------------------------------

def pool_item_counts(spark, root) -> DataFrame:
    """Item rows per pool owner id (owners need not be users)."""
    return counts.pool_item_counts(load(spark, root))


def challenge_type_counts(spark, root) -> DataFrame:
    """Placement rows per challenge owner and render type, as stored."""
    return counts.challenge_type_counts(load(spark, root))


def challenge_count_pivot(spark, root) -> DataFrame:
    """Per challenge owner: assessment, video, live and all placements."""
    return counts.challenge_count_pivot(counts.challenge_type_counts(load(spark, root)))


def owner_item_counts(spark, root) -> DataFrame:
    """Lifetime counts by kind for every user, 0 for users with no content."""
    return counts.owner_item_counts(load(spark, root))


def recent_item_counts(spark, root, cutoff=RECENT_CUTOFF) -> DataFrame:
    """Pool items and placements created after the cutoff, per user with any."""
    return counts.recent_item_counts(load(spark, root), cutoff)


def user_profiles(spark, root, more_than=SELECTION_THRESHOLD,
                  cutoff=RECENT_CUTOFF) -> DataFrame:
    """The users selected for export, with the profile written to metadata.json."""
    return profiles.user_profiles(load(spark, root), more_than, cutoff)


def users_by_total(spark, root, more_than=SELECTION_THRESHOLD) -> DataFrame:
    """Selected users ranked by lifetime total, largest first."""
    return profiles.users_by_total(load(spark, root), more_than)


def recent_users_by_total(spark, root, cutoff=RECENT_CUTOFF) -> DataFrame:
    """Users with recent content ranked by recent total, smallest first."""
    return profiles.recent_users_by_total(load(spark, root), cutoff)


# Items -----------------------------------------------------------------

def challenge_items(spark, root) -> DataFrame:
    """For every user, one row per placement of an existing revision in a challenge they own."""
    return items.challenge_items(load(spark, root)).select(*ITEM_OUT)


def pool_items(spark, root) -> DataFrame:
    """For every user, one row per draft revision of an item in a pool they own."""
    return items.pool_items(load(spark, root)).select(*ITEM_OUT)


def user_items(spark, root) -> DataFrame:
    """Tagged items of every user from both paths, with the path they came from."""
    return items.user_items(load(spark, root)).select(*ITEM_OUT, "tags", "source")


def owner_items(spark, root, owners) -> DataFrame:
    """Tagged items of the given user ids (a list or a one-column table)."""
    return items.owner_items(load(spark, root), owners)


def export_items(spark, root, more_than=SELECTION_THRESHOLD) -> DataFrame:
    """Tagged items of the selected users, as the export writes them."""
    return items.item_record(plan_for(spark, root, more_than).items)


def revision_tags(spark, root) -> DataFrame:
    """Tag names per revision, repeats and NULL names kept."""
    return items.revision_tags(load(spark, root))


def pool_tags(spark, root, limit: int = 10) -> DataFrame:
    """Tag names made in each pool, for up to ``limit`` pools."""
    return items.pool_tags(load(spark, root), limit)


# JSON and assets ---------------------------------------------------------

def items_json(spark, root) -> DataFrame:
    """The items.json text of each selected user's bundle; an error names users for whom it is too large."""
    return plan_for(spark, root).materialise().items_json


def metadata_json(spark, root) -> DataFrame:
    """The metadata.json text of each selected user's bundle."""
    return plan_for(spark, root).metadata_json


def asset_references(spark, root, prefix=ASSET_URL_PREFIX) -> DataFrame:
    """Every hosted-image link in the selected users' items, repeats included."""
    return plan_for(spark, root, prefix=prefix).references


def distinct_assets(spark, root) -> DataFrame:
    """One row per selected user and linked file name, with its link count."""
    return plan_for(spark, root).distinct_assets


def resolved_assets(spark, root) -> DataFrame:
    """Each selected user's linked names paired with the stored bytes."""
    return plan_for(spark, root).resolved_assets


def _written(df: DataFrame, path: str | None, name: str) -> DataFrame:
    """``df`` written as a Parquet table, by default to a fresh shared folder, and read back."""
    path = path or shared_scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def missing_assets(spark, root, out_table: str | None = None) -> DataFrame:
    """Linked names the image store lacks; the export goes on without them. Also written to ``out_table``."""
    return _written(plan_for(spark, root).missing_assets, out_table, "missing-images")


def missing_asset_sources(spark, root) -> DataFrame:
    """Per selected user and missing image, the exported items that link it."""
    plan = plan_for(spark, root)
    return A.missing_asset_sources(plan.facts, plan.assets, plan.prefix)


def unreferenced_assets(spark, root) -> DataFrame:
    """Stored images no selected user links: candidates for cleanup."""
    plan = plan_for(spark, root)
    return A.unreferenced_assets(plan.distinct_assets, plan.assets)


def asset_fanout(spark, root) -> DataFrame:
    """Per stored image: how many bundles copy it and the bytes copied."""
    plan = plan_for(spark, root)
    return A.asset_fanout(plan.distinct_assets, plan.assets)


def approx_distinct_assets(spark, root) -> DataFrame:
    """Cheap per-user estimate of distinct linked names (HLL sketches)."""
    return A.approx_distinct_assets(plan_for(spark, root).references)


def bundle_entries(spark, root) -> DataFrame:
    """Every file of every bundle with its path and bytes."""
    return X.bundle_entries(plan_for(spark, root).materialise())


def bundle_size_check(spark, root) -> DataFrame:
    """Per selected user: item and image counts and bytes, and whether the bundle is too large."""
    return X.bundle_size_check(plan_for(spark, root).materialise())


def export_preflight(spark, root, out_table: str | None = None) -> DataFrame:
    """Selected users the export must skip, with the reason for each. Also written to ``out_table``."""
    return _written(X.export_preflight(plan_for(spark, root).materialise()), out_table, "quarantine")


# Audits ----------------------------------------------------------------

def render_type_census(spark, root) -> DataFrame:
    """Every stored render type with its challenge and placement counts."""
    return audit.render_type_census(load(spark, root))


def orphan_content(spark, root) -> DataFrame:
    """Item and placement rows that count for nobody: missing container or owner."""
    return audit.orphan_content(load(spark, root))


def export_count_gap(spark, root, more_than=SELECTION_THRESHOLD) -> DataFrame:
    """Per selected user: items counted, items exported, and the difference."""
    t = load(spark, root)
    return audit.export_count_gap(t, _selected(t, more_than))


def empty_bundles(spark, root, more_than=SELECTION_THRESHOLD) -> DataFrame:
    """Selected users with no exported item (their items.json is [])."""
    t = load(spark, root)
    return audit.empty_bundles(t, _selected(t, more_than))


def draftless_items(spark, root) -> DataFrame:
    """Items no revision drafts: counted in profiles, never exported."""
    return audit.draftless_items(load(spark, root))


def multi_draft_items(spark, root) -> DataFrame:
    """Items with two or more drafts, which the export emits more than once."""
    return audit.multi_draft_items(load(spark, root))


def dangling_placements(spark, root) -> DataFrame:
    """Placements whose revision is missing, by (challenge, revision)."""
    return audit.dangling_placements(load(spark, root))


def tag_name_usage(spark, root) -> DataFrame:
    """Per stored tag name: tags, pools and revisions it labels."""
    return audit.tag_name_usage(load(spark, root))


def tag_name_variants(spark, root) -> DataFrame:
    """Tag names that differ only by case or surrounding blanks."""
    return audit.tag_name_variants(load(spark, root))


def username_audit(spark, root) -> DataFrame:
    """Usernames that cannot be folder names, are padded, or clash ignoring case."""
    return audit.username_audit(load(spark, root))


# Writing jobs ------------------------------------------------------------

def _out(spark, out):
    return out or shared_scratch(spark, "ownerpack-export")


def export_bundles(spark, root, out: str | None = None) -> DataFrame:
    """Write every bundle under ``out`` and return one summary row per exported user."""
    return X.export_bundles(spark, plan_for(spark, root), _out(spark, out)).summary


def export_receipts(spark, root, out: str | None = None) -> DataFrame:
    """Run the export and return one receipt per archive stored."""
    return X.export_bundles(spark, plan_for(spark, root), _out(spark, out)).receipts


def write_bundle_tree(spark, root, out: str | None = None) -> DataFrame:
    """Write only the unzipped folders; one row per file written."""
    result = X.export_bundles(spark, plan_for(spark, root), _out(spark, out),
                              write_zip=False)
    return (result.written.where(F.col("kind") == sinks.TREE)
            .select("username", "path", "n_bytes"))


def zip_bundles(spark, root, out: str | None = None) -> DataFrame:
    """Write the zips and return each archive's bytes."""
    plan = plan_for(spark, root).materialise()
    layout = sinks.Layout(_out(spark, out).rstrip("/"), sinks.new_run_id())
    X.export_preflight(plan).write.parquet(layout.table("quarantine"))
    quarantine = spark.read.parquet(layout.table("quarantine"))
    exported = plan.restrict(plan.counts.select("id").join(
        quarantine.select(F.col("user_id").alias("id")), "id", "left_anti"))
    stored = X.store_linked_images(exported, layout, write_tree=False)
    written = sinks.write_bundles(X.bundle_parts(exported, stored), layout, write_tree=False,
                                  write_zip=True, emit_archive=True)
    return (written.where(F.col("kind") == sinks.ARCHIVE)
            .select("user_id", "username", "archive"))


def export_mailing(spark, root, out: str | None = None) -> DataFrame:
    """Run the export and list the address that each user's archive goes to."""
    plan = plan_for(spark, root)
    return X.mailing_list(X.export_bundles(spark, plan, _out(spark, out)), plan)


def bundle_documents(spark, root, out: str | None = None) -> DataFrame:
    """Run the export and turn its archives into readable texts, one per user and quiz or pool title."""
    out = _out(spark, out)
    X.export_bundles(spark, plan_for(spark, root), out, write_tree=False)
    return archives.readable_documents(archives.archive_names(spark, out), out)


def archive_import(spark, root, out: str | None = None, bank: str | None = None) -> DataFrame:
    """Run the export and load its archives into a question bank, each question and image once."""
    out = _out(spark, out)
    X.export_bundles(spark, plan_for(spark, root), out, write_tree=False)
    return question_bank.import_archives(spark, out, bank or shared_scratch(spark, "question-bank"))


def export_skipped(spark, root, out: str | None = None) -> DataFrame:
    """Write the archives of users whom the export skips, under safe names, to ``<out>-skipped``."""
    return skipped.export_skipped(spark, plan_for(spark, root), _out(spark, out))


def source_retirement(spark, root, out: str | None = None, kept: str | None = None) -> DataFrame:
    """Run the export, then write what other users still need as a new snapshot and list the removed rows."""
    out = _out(spark, out)
    exported = X.export_bundles(spark, plan_for(spark, root), out, write_tree=False).summary
    return retirement.retire(spark, load(spark, root), retirement.archived_users(spark, exported, out),
                             kept or shared_scratch(spark, "retired"))


def export_verify(spark, root, out: str) -> DataFrame:
    """Compare the archives under an output root with what the tables give now."""
    return verify.export_verify(spark, plan_for(spark, root), out)


def dump_export(spark, dump: str, out: str | None = None) -> DataFrame:
    """The whole export from a database dump: ``public.<table>/1/*.parquet`` and a folder ``images``."""
    plan = X.ExportPlan(load(spark, dump, EXPORT_LAYOUT), image_folder=f"{dump}/images")
    return X.export_bundles(spark, plan, _out(spark, out)).summary


def export_rerun(spark, root, out: str) -> DataFrame:
    """Rerun the export over an existing output root and list the bundle files after it."""
    return X.export_rerun(spark, plan_for(spark, root), out)
