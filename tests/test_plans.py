"""Plan shape: the relational jobs stay in the JVM, and results do not depend on partitioning."""

from __future__ import annotations

import pytest

from conftest import snapshot_dir
from ownerpack import jobs
from ownerpack.functions.json import collect_items_json

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "FlatMapGroupsInArrow", "PythonUDF")

JVM_ONLY = ["user_profiles", "owner_item_counts", "recent_item_counts", "export_items",
            "items_json", "metadata_json", "asset_references", "distinct_assets",
            "missing_assets", "bundle_entries", "bundle_size_check", "export_preflight"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_operators(spark, name):
    plan = _plan(getattr(jobs, name)(spark, snapshot_dir("sf0.001")))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_filters_and_columns_reach_the_scan(spark):
    df = jobs.recent_item_counts(spark, snapshot_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(createdAt), GreaterThan(createdAt," in plan
    assert "ReadSchema: struct<poolId:string,createdAt:timestamp>" in plan


@pytest.mark.parametrize("name", ["items_json", "metadata_json", "user_profiles",
                                  "bundle_size_check", "distinct_assets"])
def test_results_do_not_depend_on_partitioning(spark, name):
    root = snapshot_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(getattr(jobs, name)(spark, root).collect(), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(getattr(jobs, name)(spark, root).collect(), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


@pytest.mark.parametrize("job", [jobs.bundle_entries, jobs.bundle_size_check, jobs.export_preflight, jobs.zip_bundles])
def test_bundle_jobs_join_the_items_once(spark, job):
    """The returned plan reads the stored per-item table, never the revisions again."""
    assert not any("item_revision" in name for name in job(spark, snapshot_dir("sf0.001")).inputFiles())


def test_finished_item_lists_are_not_joined_again(spark):
    """A user's items can be hundreds of MB as one value, so nothing may copy it after it is put together."""
    users = spark.createDataFrame([("u1", "ada"), ("u2", "bo")], "id string, username string")
    items = spark.createDataFrame([("u1", 0, "a", "2", '{"n":2}'), ("u1", 0, "a", "1", '{"n":1}')],
                                  "user_id string, source_rank int, context string, item_id string, json string")
    lists = collect_items_json(users, items, keep=("username",))
    assert sorted(lists.collect()) == [("u1", "ada", '[{"n":1},{"n":2}]'), ("u2", "bo", "[]")]
    assert "Join" not in _plan(lists)
