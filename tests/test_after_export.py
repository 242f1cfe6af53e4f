"""What becomes of an export: a question bank from its archives, and the retired source. Damaged files are made up."""

from __future__ import annotations

import json
import random
import re
import zipfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import snapshot_dir
from ownerpack import jobs
from ownerpack.config import ASSET_NAME_PATTERN, ASSET_URL_PREFIX
from ownerpack.operators import items
from ownerpack.plans import export as X
from ownerpack.plans import  skipped
from ownerpack.session import spread

ROOT = snapshot_dir("sf0.01")
LINK = re.compile(re.escape(ASSET_URL_PREFIX) + "(" + ASSET_NAME_PATTERN + ")")


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory):
    """An export of the whole snapshot with one archive damaged: its root, its summary, the damaged user."""
    out = tmp_path_factory.mktemp("exported") / "out"
    summary = X.export_bundles(spark, jobs.plan_for(spark, ROOT), str(out), write_tree=False).summary
    damaged = sorted((out / "zipped").iterdir())[0]
    data = bytearray(damaged.read_bytes())
    data[len(data) // 3] ^= 0xFF
    damaged.write_bytes(data)
    return out, summary, damaged.stem


def plainly_removed(rows, users):
    """The rows that go with ``users``, found one by one: table -> Counter of first columns."""
    pools = {r.id for r in rows["pool"] if r.ownerId in users}
    challenges = {r.id for r in rows["challenge"] if r.ownerId in users}
    ties = defaultdict(set)
    pool_of = {r.id: r.poolId for r in rows["item"]}
    for r in rows["item_revision"]:
        if r.draftItemId in pool_of:
            ties[r.id].add(pool_of[r.draftItemId] in pools)
    for r in rows["challenge_item"]:
        ties[r.itemRevisionId].add(r.challengeId in challenges)
    gone = {
        "app_user": [r for r in rows["app_user"] if r.id in users],
        "pool": [r for r in rows["pool"] if r.id in pools],
        "challenge": [r for r in rows["challenge"] if r.id in challenges],
        "item": [r for r in rows["item"] if r.poolId in pools],
        "challenge_item": [r for r in rows["challenge_item"] if r.challengeId in challenges],
        "item_revision": [r for r in rows["item_revision"] if ties[r.id] == {True}],
    }
    revisions = {r.id for r in gone["item_revision"]}
    gone["item_tag_mapping"] = [r for r in rows["item_tag_mapping"] if r.itemRevisionId in revisions]
    carried = {r.itemTagId for r in rows["item_tag_mapping"] if r.itemRevisionId not in revisions}
    gone["item_tag"] = [r for r in rows["item_tag"] if r.poolId in pools and r.id not in carried]

    def links(some):
        texts = [[r.title for r in some["pool"]], [r.title for r in some["challenge"]], [r.normalizedName for r in some["item_tag"]],
                 *([r.title, r.itemDoc, r.explanationDoc] for r in some["item_revision"])]
        return {name for group in texts for text in group if text for name in LINK.findall(text)}

    kept = {t: [r for r in rows[t] if r.id not in {g.id for g in gone[t]}] for t in ("pool", "challenge", "item_tag", "item_revision")}
    unused = links(gone) - links(kept)
    gone["assets"] = [r for r in rows["assets"] if r.file_name in unused]
    return {(table, r[0]): n for table, some in gone.items() for r, n in Counter((r[0],) for r in some).items()}


def test_skipped_users_get_safe_names_and_parts_within_the_limit(spark, tmp_path):
    limit = 6_000
    plan = jobs.plan_for(spark, ROOT)
    rows = skipped.export_skipped(spark, plan, str(tmp_path / "out"), limit).collect()
    sizes = {r.user_id: r for r in X.bundle_size_check(plan, limit).collect()}
    reasons = defaultdict(set)
    for r in X.export_preflight(plan, X.bundle_size_check(plan, limit)).collect():
        reasons[r.user_id].add(r.reason)
    assert {r.user_id for r in rows} == set(reasons) and {"too_large"} < set().union(*reasons.values())
    assert len({r.archive for r in rows}) == len(rows) and all(re.fullmatch("[a-z0-9_-]{1,100}", r.archive) for r in rows)

    assert max(r.n_parts for r in rows) > 2

    stored = {r.file_name: len(r.content) for r in plan.assets.collect()}
    whole = {r.user_id: json.loads(r.json) for r in plan.items_json.collect()}
    folder = tmp_path / "out-skipped/zipped"
    for r in rows:
        names = [r.archive] if r.n_parts == 1 else [f"{r.archive}-{i + 1}" for i in range(r.n_parts)]
        assert r.n_parts == 1 or sizes[r.user_id].too_large
        held, images = [], set()
        for name in names:
            archive = zipfile.ZipFile(folder / f"{name}.zip")
            some = json.loads(archive.read("items.json"))
            inside = {n[7:] for n in archive.namelist() if n.startswith("images/")}
            texts = [x for i in some for x in (*(v for k, v in i.items() if k not in ("user_id", "tags")), *(i["tags"] or [])) if x]
            assert inside == {n for x in texts for n in LINK.findall(x)} & stored.keys()
            size = sum(len(x.encode()) for x in texts) + sum(stored[n] for n in inside)
            assert size <= limit or len(some) == 1
            assert json.loads(archive.read("metadata.json"))
            held += some
            images |= inside
        assert Counter(map(str, held)) == Counter(map(str, whole[r.user_id]))
        assert (r.n_items, r.n_images) == (len(held), len(images))
    assert len(list(folder.iterdir())) == sum(r.n_parts for r in rows)
    before = {p.name: p.read_bytes() for p in folder.iterdir()}
    assert sorted(skipped.export_skipped(spark, plan, str(tmp_path / "out"), limit).collect()) == sorted(rows)
    assert {p.name: p.read_bytes() for p in folder.iterdir()} == before


def test_rows_are_dealt_out_after_a_join_on_the_same_key(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        rows = spark.range(99).join(spark.range(9).hint("merge"), "id", "left_anti")
        assert spread(rows, "id").select(F.spark_partition_id()).distinct().count() > 4
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
