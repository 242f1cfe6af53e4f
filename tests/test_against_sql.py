"""Each job equals its checking SQL, run by DuckDB over the same Parquet files."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, snapshot_dir
from ownerpack import jobs
from ownerpack.operators import assets, audit, counts, items, profiles
from ownerpack.plans import export
from ownerpack.sources import assets as asset_source
from ownerpack.sources import snapshot

CASES = {
    "pool_item_counts": (jobs.pool_item_counts, counts.POOL_ITEM_COUNTS_SQL),
    "challenge_type_counts": (jobs.challenge_type_counts, counts.CHALLENGE_TYPE_COUNTS_SQL),
    "challenge_count_pivot": (jobs.challenge_count_pivot, counts.CHALLENGE_COUNT_PIVOT_SQL),
    "owner_item_counts": (jobs.owner_item_counts, counts.OWNER_ITEM_COUNTS_SQL),
    "recent_item_counts": (jobs.recent_item_counts, counts.RECENT_ITEM_COUNTS_SQL),
    "user_profiles": (jobs.user_profiles, profiles.USER_PROFILES_SQL),
    "users_by_total": (jobs.users_by_total, profiles.USERS_BY_TOTAL_SQL),
    "recent_users_by_total": (jobs.recent_users_by_total, profiles.RECENT_USERS_BY_TOTAL_SQL),
    "challenge_items": (jobs.challenge_items, items.CHALLENGE_ITEMS_SQL),
    "pool_items": (jobs.pool_items, items.POOL_ITEMS_SQL),
    "user_items": (jobs.user_items, items.USER_ITEMS_SQL),
    "export_items": (jobs.export_items, items.EXPORT_ITEMS_SQL),
    "revision_tags": (jobs.revision_tags, items.REVISION_TAGS_SQL),
    "asset_references": (jobs.asset_references, assets.ASSET_REFERENCES_SQL),
    "distinct_assets": (jobs.distinct_assets, assets.DISTINCT_ASSETS_SQL),
    "resolved_assets": (jobs.resolved_assets, assets.RESOLVED_ASSETS_SQL),
    "missing_assets": (jobs.missing_assets, assets.MISSING_ASSETS_SQL),
    "unreferenced_assets": (jobs.unreferenced_assets, assets.UNREFERENCED_ASSETS_SQL),
    "asset_fanout": (jobs.asset_fanout, assets.ASSET_FANOUT_SQL),
    "missing_asset_sources": (jobs.missing_asset_sources, assets.MISSING_ASSET_SOURCES_SQL),
    "render_type_census": (jobs.render_type_census, audit.RENDER_TYPE_CENSUS_SQL),
    "orphan_content": (jobs.orphan_content, audit.ORPHAN_CONTENT_SQL),
    "draftless_items": (jobs.draftless_items, audit.DRAFTLESS_ITEMS_SQL),
    "multi_draft_items": (jobs.multi_draft_items, audit.MULTI_DRAFT_ITEMS_SQL),
    "dangling_placements": (jobs.dangling_placements, audit.DANGLING_PLACEMENTS_SQL),
    "tag_name_usage": (jobs.tag_name_usage, audit.TAG_NAME_USAGE_SQL),
    "username_audit": (jobs.username_audit, audit.USERNAME_AUDIT_SQL),
    "tag_name_variants": (jobs.tag_name_variants, audit.TAG_NAME_VARIANTS_SQL),
    "export_count_gap": (jobs.export_count_gap, export.EXPORT_COUNT_GAP_SQL),
    "empty_bundles": (jobs.empty_bundles, export.EMPTY_BUNDLES_SQL),
    "bundle_size_check": (jobs.bundle_size_check, export.BUNDLE_SIZE_CHECK_SQL),
    "export_preflight": (jobs.export_preflight, export.EXPORT_PREFLIGHT_SQL),
    "snapshot_load": (jobs.snapshot_load, snapshot.SNAPSHOT_LOAD_SQL),
    "asset_scan": (jobs.asset_scan, asset_source.ASSET_SCAN_SQL),
}

SNAPSHOTS = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module", params=SNAPSHOTS)
def snap(request):
    root = snapshot_dir(request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, snap, name):
    root, con = snap
    job, sql = CASES[name]
    assert_same_rows(job(spark, root), con, sql)
