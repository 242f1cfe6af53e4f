"""Sources read everything; rankings and approximate counts hold their promises."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import snapshot_dir
from ownerpack import jobs
from ownerpack.functions.json import item_json
from ownerpack.operators.ranking import with_positions
from ownerpack.sources.assets import image_folder, read_named_files
from ownerpack.sources.snapshot import (EXPORT_LAYOUT, MissingColumnError, snapshot_catalog,
                                        snapshot_load)


@pytest.fixture(scope="module")
def image_dir():
    folder = tempfile.mkdtemp(prefix="images-")
    files = {"a-1.png": b"aaa", "_b-2.png": b"bb", ".c-3.png": b"c", "zero-4.gif": b""}
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    return folder, files


def test_image_folder_reads_hidden_and_empty_files(spark, image_dir):
    folder, files = image_dir
    got = {r["file_name"]: bytes(r["content"]) for r in image_folder(spark, folder).collect()}
    assert got == files


def test_read_named_files(spark, image_dir):
    folder, files = image_dir
    names = spark.createDataFrame([("_b-2.png",), ("zero-4.gif",), ("nope-9.png",),
                                   ("_b-2.png",)], "file_name string")
    got = {r["file_name"]: bytes(r["content"]) for r in read_named_files(names, folder).collect()}
    assert got == {"_b-2.png": b"bb", "zero-4.gif": b""}


def test_export_layout_and_missing_columns(spark):
    root = tempfile.mkdtemp(prefix="layout-")
    src = snapshot_dir("sf0.001")
    for table in ("app_user", "pool"):
        df = spark.read.parquet(f"{src}/{table}.parquet")
        if table == "pool":
            df = df.drop("title")
        df.write.parquet(f"{root}/public.{'user' if table == 'app_user' else table}/1")
    t = snapshot_catalog(spark, root, tables=["app_user"], layout=EXPORT_LAYOUT)
    assert t["app_user"].count() == spark.read.parquet(f"{src}/app_user.parquet").count()
    with pytest.raises(MissingColumnError, match="'pool'.*'title'"):
        snapshot_catalog(spark, root, tables=["pool"], layout=EXPORT_LAYOUT)


def test_snapshot_load_counts_empty_table(spark):
    root = tempfile.mkdtemp(prefix="empty-")
    spark.createDataFrame([], "id string, username string, email string, googleEmail string") \
        .write.parquet(f"{root}/app_user.parquet")
    rows = snapshot_load(spark, root, tables=["app_user"]).collect()
    assert [(r["table_name"], r["n_rows"], r["n_columns"]) for r in rows] == [("app_user", 0, 4)]


def test_positions_follow_the_order(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("n"),
                                     F.col("id").cast("string").alias("id")).repartition(7)
    ranked = with_positions(df, [F.col("n").desc(), F.col("id")]).collect()
    ranked.sort(key=lambda r: r["position"])
    assert [r["position"] for r in ranked] == list(range(1, 5001))
    keys = [(-r["n"], r["id"]) for r in ranked]
    assert keys == sorted(keys)


def test_users_by_total_is_non_increasing(spark):
    rows = sorted(jobs.users_by_total(spark, snapshot_dir("sf0.01")).collect(),
                  key=lambda r: r["position"])
    totals = [r["num_items"] for r in rows]
    assert totals == sorted(totals, reverse=True) and all(t > 10 for t in totals)


def test_approx_distinct_assets(spark):
    root = snapshot_dir("sf0.01")
    exact = {r["user_id"]: r["n"] for r in jobs.distinct_assets(spark, root)
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    approx = {r["user_id"]: r["n_files"] for r in jobs.approx_distinct_assets(spark, root).collect()}
    assert set(approx) == set(exact)
    for user, n in exact.items():
        if n <= 10:
            assert approx[user] == n
        else:
            assert abs(approx[user] - n) <= 0.1 * n


def _py_item(r):
    item = {"user_id": r["user_id"], "context": r["context"], "item_id": r["item_id"],
            "item_title": r["item_title"], "item_doc": r["item_doc"]}
    if r["explanation_doc"] is not None:
        item["explanation_doc"] = r["explanation_doc"]
    item["tags"] = None if r["tags"] is None else list(r["tags"])
    return item


def test_items_json_equals_python_serialisation(spark):
    root = snapshot_dir("odd")
    plan = jobs.plan_for(spark, root)
    docs = {r["user_id"]: json.loads(r["json"]) for r in plan.items_json.collect()}
    by_user = {}
    for r in plan.items.collect():
        by_user.setdefault(r["user_id"], []).append((r["source_rank"], _py_item(r)))
    assert set(docs) == {r["id"] for r in plan.counts.collect()}
    for user, items in docs.items():
        want = by_user.get(user, [])
        ranks = [rank for rank, _ in sorted(want, key=lambda x: x[0])]
        got_keys = [json.dumps(i, sort_keys=False) for i in items]
        want_keys = [json.dumps(i, sort_keys=False) for _, i in sorted(want, key=lambda x: x[0])]
        assert sorted(got_keys) == sorted(want_keys)
        n_challenge = ranks.count(0)
        assert sorted(got_keys[:n_challenge]) == sorted(want_keys[:n_challenge])


def test_item_json_keeps_unicode_and_control_characters(spark):
    # Made-up text with a control character, emoji and right-to-left script.
    text = "a\u0001b \U0001F600 שלום \"q\" \\"
    df = spark.createDataFrame([("u", "c", "i", text, text, None, [None, "t"])],
                               "user_id string, context string, item_id string, "
                               "item_title string, item_doc string, explanation_doc string, "
                               "tags array<string>")
    out = df.select(item_json().alias("j")).first()["j"]
    assert json.loads(out) == {"user_id": "u", "context": "c", "item_id": "i",
                               "item_title": text, "item_doc": text, "tags": [None, "t"]}
    assert "\U0001F600" in out


@pytest.mark.parametrize("snap", ["odd", "sf0.01"])
@pytest.mark.parametrize("more_than", [10, 0, -1])
def test_fused_profiles_equal_stepwise(spark, snap, more_than):
    from ownerpack.operators import profiles
    t = jobs.load(spark, snapshot_dir(snap))
    fused = profiles.user_profiles(t, more_than)
    stepwise = profiles.user_profiles_stepwise(t, more_than)
    assert sorted(fused.collect(), key=repr) == sorted(stepwise.collect(), key=repr)


def test_user_items_equals_both_paths(spark):
    from ownerpack.operators import items
    t = jobs.load(spark, snapshot_dir("odd"))
    tags = items.revision_tags(t)
    both = items.all_items(items.attach_tags(items.challenge_items(t), tags),
                           items.attach_tags(items.pool_items(t), tags))
    cols = ["user_id", "context", "item_id", "tags", "source", "source_rank"]
    assert sorted(both.select(cols).collect(), key=repr) == sorted(
        items.user_items(t).select(cols).collect(), key=repr)


def test_owner_items_is_a_union_over_owners(spark):
    from ownerpack.operators import items
    t = jobs.load(spark, snapshot_dir("odd"))
    ids = [r["id"] for r in t["app_user"].select("id").limit(6).collect()]
    cols = ["user_id", "context", "item_id", "source"]
    together = sorted(items.owner_items(t, ids + ids[:2] + ["no-such-user"])
                      .select(cols).collect(), key=repr)
    apart = sorted(items.owner_items(t, ids[:3]).select(cols).collect()
                   + items.owner_items(t, ids[3:]).select(cols).collect(), key=repr)
    assert together == apart


def test_resolved_and_missing_partition_distinct_pairs(spark):
    plan = jobs.plan_for(spark, snapshot_dir("odd"))
    pairs = {(r["user_id"], r["file_name"]) for r in plan.distinct_assets.collect()}
    resolved = {(r["user_id"], r["file_name"]) for r in plan.resolved_assets.collect()}
    missing = {(r["user_id"], r["file_name"]) for r in plan.missing_assets.collect()}
    assert resolved | missing == pairs
    assert not resolved & missing
    assert pairs
