"""The export's rules on a hand-built snapshot, checked value by value."""

from __future__ import annotations

import io
import json
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from edge_snapshot import USERS, edge_snapshot
from ownerpack.config import ASSET_URL_PREFIX as H
from ownerpack.functions.json import require_fitting_values
from ownerpack.functions.links import file_name_of, links_in
from ownerpack.operators.items import pool_tags
from ownerpack.plans import export as X


@pytest.fixture(scope="module")
def plan(spark):
    return X.ExportPlan(edge_snapshot(spark), more_than=2)


def by_name(rows, key="username"):
    return {r[key]: r for r in rows}


def test_profiles(plan):
    rows = {r["username"]: r for r in plan.profiles.collect()}
    assert set(rows) == {"ada", "cy"}
    ada, cy = rows["ada"], rows["cy"]
    assert tuple(ada["itemCounts"]) == (7, 2, 5, 2, 1, 1)
    assert ada["recentItemCount"] == 2
    assert tuple(cy["itemCounts"]) == (3, 3, 0, 0, 0, 0)
    assert cy["recentItemCount"] == 0


def test_items_of_ada(plan):
    rows = [r for r in plan.items.collect() if r["user_id"] == "u1"]
    got = sorted((r["source_rank"], r["context"], r["item_id"], r["explanation_doc"],
                  None if r["tags"] is None else tuple(r["tags"])) for r in rows)
    assert got == [
        (0, "Misc", "r2", "", (None,)),
        (0, "Quiz", "r1", None, ("algebra", "algebra")),
        (0, "Quiz", "r1", None, ("algebra", "algebra")),
        (1, "Algebra", "r1", None, ("algebra", "algebra")),
        (1, "Algebra", "r3", f"{H}_b-3.png", None),
        (1, "Algebra", "r4", "x", None),
    ]


def test_items_too_large_for_one_value_are_named(plan):
    with pytest.raises(ValueError, match=r"exceed 600 bytes.*: u1 \([0-9,]+ bytes\)$"):
        require_fitting_values(plan.facts, 600)
    require_fitting_values(plan.facts, 1_000_000)


def test_tags_of_some_pools(plan):
    tags, pools = plan.t["item_tag"].collect(), {r.id for r in plan.t["pool"].collect()}
    want = {p: sorted(repr(r.normalizedName) for r in tags if r.poolId == p) for p in pools & {r.poolId for r in tags}}
    for limit in (1, 10):
        got = {r.id: sorted(map(repr, r.tags)) for r in pool_tags(plan.t, limit).collect()}
        assert len(got) == min(limit, len(want)) and got.items() <= want.items()


def test_items_json(plan):
    docs = {r["user_id"]: r["json"] for r in plan.items_json.collect()}
    assert docs["u3"] == "[]"
    items = json.loads(docs["u1"])
    assert [i["context"] for i in items][:3] == ["Misc", "Quiz", "Quiz"]
    assert {i["context"] for i in items[3:]} == {"Algebra"}
    for item in items:
        keys = list(item)
        expected = ["user_id", "context", "item_id", "item_title", "item_doc",
                    "explanation_doc", "tags"]
        if item["item_id"] == "r1":
            expected.remove("explanation_doc")
        assert keys == expected
    assert items[0]["explanation_doc"] == "" and items[0]["tags"] == [None]
    assert [i["tags"] for i in items if i["item_id"] == "r3"] == [None]


def test_metadata_json_layout(plan):
    docs = {r["user_id"]: r["json"] for r in plan.metadata_json.collect()}
    assert docs["u3"] == "\n".join([
        "{",
        '  "id": "u3",',
        '  "username": "cy",',
        '  "email": null,',
        '  "googleEmail": "cy@example.org",',
        '  "itemCounts": {',
        '    "all": 3,',
        '    "poolItems": 3,',
        '    "challengeItems": 0,',
        '    "assessmentItems": 0,',
        '    "liveItems": 0,',
        '    "videoItems": 0',
        "  },",
        '  "recentItemCount": 0',
        "}",
    ])
    parsed = json.loads(docs["u1"])
    assert list(parsed) == ["id", "username", "email", "googleEmail", "itemCounts",
                            "recentItemCount"]


def test_links(plan):
    refs = [r for r in plan.references.collect() if r["user_id"] == "u1"]
    assert len(refs) == 9
    names = {r["file_name"] for r in refs}
    assert names == {"a-1.png", "clip-2.mp", "_b-3.png", "zero-4.gif"}
    missing = {(r["user_id"], r["file_name"]) for r in plan.missing_assets.collect()}
    assert missing == {("u1", "clip-2.mp")}
    resolved = {(r["user_id"], r["file_name"]): r["n_bytes"]
                for r in plan.resolved_assets.collect()}
    assert resolved == {("u1", "a-1.png"): 3, ("u1", "_b-3.png"): 3, ("u1", "zero-4.gif"): 0}


@pytest.mark.parametrize("tail,name", [
    ("a-1.png", "a-1.png"), ("a_b-c-12.JPG?x=1", "a_b-c-12.JPG"), ("_a-1.png", "_a-1.png"),
    ("--1.png", "--1.png"), ("a-1.mp4", "a-1.mp"), ("a-1.tar.gz", "a-1.tar"),
    ("a.png", None), ("-1.png", None), ("d/a-1.png", None), ("a.b-1.png", None),
    ("é-1.png", None), ("a-1.3gp", None),
])
def test_link_matching(spark, tail, name):
    df = spark.createDataFrame([(H + tail,)], "t string")
    found = df.select(F.transform(links_in(F.col("t")), lambda u: file_name_of(u))
                      .alias("n")).first()["n"]
    assert found == ([] if name is None else [name])


def test_other_hosts_do_not_match(spark):
    text = ("http://files.itembank-user.example/a-1.png "
            "https://FILES.itembank-user.example/b-2.png "
            f"{H}sub/c-3.png {H}d-4.png?w=3")
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(links_in(F.col("t")).alias("l")).first()["l"] == [H + "d-4.png"]


def _files_under(root):
    out = {}
    for folder, _dirs, files in os.walk(root):
        for name in files:
            path = os.path.join(folder, name)
            with open(path, "rb") as f:
                out[os.path.relpath(path, root)] = f.read()
    return out


def test_export_writes_bundles_and_zips(spark, plan):
    out = tempfile.mkdtemp(prefix="edge-export-")
    result = X.export_bundles(spark, plan, out)
    summary = by_name(result.summary.collect())
    assert set(summary) == {"ada", "cy"}
    assert (summary["ada"]["n_items"], summary["ada"]["n_images"],
            summary["ada"]["n_missing"]) == (6, 3, 1)
    with zipfile.ZipFile(os.path.join(out, "zipped", "ada.zip")) as z:
        assert sorted(z.namelist()) == ["images/_b-3.png", "images/a-1.png",
                                        "images/zero-4.gif", "items.json", "metadata.json"]
        tree = _files_under(os.path.join(out, "unzipped", "ada"))
        assert {n: z.read(n) for n in z.namelist()} == tree
        assert all(i.compress_type == zipfile.ZIP_DEFLATED for i in z.infolist())
    with zipfile.ZipFile(os.path.join(out, "zipped", "cy.zip")) as z:
        assert z.read("items.json") == b"[]"
        assert json.loads(z.read("metadata.json"))["email"] is None
    receipts = by_name(result.receipts.collect())
    assert receipts["ada"]["status"] == "SUCCESS"
    assert receipts["ada"]["archive_bytes"] == os.path.getsize(
        os.path.join(out, "zipped", "ada.zip"))
    assert not os.path.exists(result.layout.staging)


def test_rerun_replaces_only_selected_users(spark, plan):
    out = tempfile.mkdtemp(prefix="edge-rerun-")
    X.export_bundles(spark, plan, out)
    clean = {k: v for k, v in _files_under(out).items()
             if k.startswith(("unzipped", "zipped"))}
    stale = os.path.join(out, "unzipped", "ada", "images", "old-9.png")
    with open(stale, "wb") as f:
        f.write(b"old")
    os.makedirs(os.path.join(out, "unzipped", "zed"))
    with open(os.path.join(out, "unzipped", "zed", "items.json"), "wb") as f:
        f.write(b"[1]")
    with open(os.path.join(out, "zipped", "zed.zip"), "wb") as f:
        f.write(b"keep me")
    listing = {r["path"]: r["n_bytes"] for r in X.export_rerun(spark, plan, out).collect()}
    after = {k: v for k, v in _files_under(out).items() if k.startswith(("unzipped", "zipped"))}
    assert not os.path.exists(stale)
    assert after["unzipped/zed/items.json"] == b"[1]"
    assert after["zipped/zed.zip"] == b"keep me"
    ours = {k: v for k, v in after.items() if "zed" not in k}
    assert ours == clean
    assert listing == {k: len(v) for k, v in after.items()}
    X.export_rerun(spark, plan, out)
    again = {k: v for k, v in _files_under(out).items() if k.startswith(("unzipped", "zipped"))}
    assert again == after


@pytest.mark.parametrize("bad", [None, "", ".", "..", "a/b", "a\\b"])
def test_bad_names_are_quarantined_before_writing(spark, bad):
    users = [("u1", bad, None, None)] + USERS[1:]
    plan = X.ExportPlan(edge_snapshot(spark, users), more_than=2)
    out = tempfile.mkdtemp(prefix="edge-bad-")
    result = X.export_bundles(spark, plan, out)
    reasons = {(r["user_id"], r["reason"]) for r in result.quarantine.collect()}
    assert ("u1", "bad_name") in reasons
    assert {r["user_id"] for r in result.summary.collect()} == {"u3"}
    assert sorted(os.listdir(os.path.join(out, "unzipped"))) == ["cy"]


def test_name_clash_and_repeated_id(spark):
    users = [("u1", "Ada", None, None), ("u3", "ada", None, None),
             ("u3", "ada", None, None), ("u2", "bo", None, None)]
    plan = X.ExportPlan(edge_snapshot(spark, users), more_than=2)
    reasons = {(r["user_id"], r["reason"]) for r in X.export_preflight(plan).collect()}
    assert reasons == {("u1", "name_clash"), ("u3", "name_clash"), ("u3", "repeated_id")}


def test_too_large_is_quarantined(spark, plan):
    sizes = X.bundle_size_check(plan, limit=10)
    flagged = {r["user_id"] for r in sizes.where("too_large").collect()}
    # cy exports no item, so its bundle text is empty and stays under the limit.
    assert flagged == {"u1"}
    reasons = {(r["user_id"], r["reason"]) for r in X.export_preflight(plan, sizes).collect()}
    assert reasons == {("u1", "too_large")}


def test_export_from_image_folder(spark):
    folder = tempfile.mkdtemp(prefix="edge-images-")
    for name, data in {"a-1.png": b"aaa", "_b-3.png": b"bbb", "zero-4.gif": b"",
                       "unused-7.png": b"u"}.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    plan = X.ExportPlan(edge_snapshot(spark), more_than=2).with_image_folder(folder)
    sizes = {r["user_id"]: r for r in X.bundle_size_check(plan).collect()}
    assert (sizes["u1"]["n_images"], sizes["u1"]["image_bytes"]) == (3, 6)
    out = tempfile.mkdtemp(prefix="edge-folder-export-")
    result = X.export_bundles(spark, plan, out)
    summary = by_name(result.summary.collect())
    assert (summary["ada"]["n_images"], summary["ada"]["n_missing"]) == (3, 1)
    tree = _files_under(os.path.join(out, "unzipped", "ada"))
    assert {k: v for k, v in tree.items() if k.startswith("images/")} == {
        "images/a-1.png": b"aaa", "images/_b-3.png": b"bbb", "images/zero-4.gif": b""}


def test_streamed_items_json_matches_job_on_odd_snapshot(spark):
    from conftest import snapshot_dir
    from ownerpack import jobs
    root = snapshot_dir("odd")
    out = tempfile.mkdtemp(prefix="odd-export-")
    summary = jobs.export_bundles(spark, root, out).collect()
    plan = jobs.plan_for(spark, root)
    expected = {r["user_id"]: json.loads(r["json"]) for r in plan.items_json.collect()}

    assert summary
    for row in summary:
        with open(os.path.join(out, "unzipped", row["username"], "items.json"), "rb") as f:
            written = json.loads(f.read().decode("utf-8"))
        want = expected[row["user_id"]]
        assert len(written) == len(want) == row["n_items"]
        assert sorted(map(json.dumps, written)) == sorted(map(json.dumps, want))
        with zipfile.ZipFile(os.path.join(out, "zipped", row["username"] + ".zip")) as z:
            tree = _files_under(os.path.join(out, "unzipped", row["username"]))
            assert {n: z.read(n) for n in z.namelist()} == tree


def test_wall_clock_timestamps_give_the_same_profiles(spark, plan):
    import datetime as dt
    from edge_snapshot import ITEMS, PLACEMENTS

    def naive(text):
        return None if text is None else dt.datetime.fromisoformat(text)

    t = edge_snapshot(spark)
    ntz = t.replace(
        item=spark.createDataFrame([(a, b, naive(c)) for a, b, c in ITEMS],
                                   "id string, poolId string, createdAt timestamp_ntz"),
        challenge_item=spark.createDataFrame(
            [(a, b, naive(c)) for a, b, c in PLACEMENTS],
            "challengeId string, itemRevisionId string, createdAt timestamp_ntz"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # Stored without a zone, and read in a session far from UTC.
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        got = sorted(X.ExportPlan(ntz, more_than=2).profiles.collect(), key=repr)
        zoned = sorted(X.ExportPlan(t, more_than=2).profiles.collect(), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = sorted(plan.profiles.collect(), key=repr)
    assert got == want
    assert zoned == want
