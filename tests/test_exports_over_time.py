"""Exports that are repeated, refreshed, read back and compared. Addresses and damaged files are made up for the tests."""

from __future__ import annotations

import json
import os
import random
import re
import time
import zipfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import snapshot_dir
from ownerpack import jobs
from ownerpack.config import TABLES
from ownerpack.operators.assets import with_contents
from ownerpack.plans import export as X
from ownerpack.session import checkpoint_dir

ROOT = snapshot_dir("sf0.01")


def files(root: Path) -> dict[str, bytes]:
    return {str(p.relative_to(root)): p.read_bytes() for p in root.rglob("*") if p.is_file()}


@pytest.fixture
def stored_items(spark):
    """Lists the per-item tables that jobs have stored for themselves."""
    return lambda: set(Path(checkpoint_dir(spark).removeprefix("file:")).glob("item-facts-*"))


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """An export of the whole snapshot: its root and its result."""
    out = tmp_path_factory.mktemp("finished") / "out"
    return out, X.export_bundles(spark, jobs.plan_for(spark, ROOT), str(out))


def test_a_fresh_export_is_the_same_everywhere(spark, finished, stored_items):
    out, result = finished
    before, kept = files(out), stored_items()
    rows = jobs.export_verify(spark, ROOT, str(out)).collect()
    assert {r.status for r in rows} == {"same"}
    assert stored_items() == kept
    assert len(rows) == sum(len(zipfile.ZipFile(p).namelist()) for p in (out / "zipped").iterdir())
    assert files(out) == before


def plain_lines(document: str) -> list[str]:
    """The lines of a document by recursion over its nodes."""
    def walk(node):
        found, run = [], ""
        for child in node.get("content", []):
            if child["type"] == "text":
                run += child["text"]
                continue
            found += [run] * bool(run)
            run = ""
            found += [child["attrs"]["src"]] if child["type"] == "image" else walk(child)
        return found + [run] * bool(run)
    return walk(json.loads(document))


def test_an_export_leaves_no_copy_of_its_items(spark, tmp_path):
    plan = jobs.plan_for(spark, ROOT)
    stored = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(stored.glob("item-facts-*"))
    X.export_bundles(spark, plan, str(tmp_path / "out"), write_zip=False)
    assert set(stored.glob("item-facts-*")) == before
    assert plan.facts.count() == plan.items.count() > 0


def test_stored_items_go_as_bundles_are_written(spark, tmp_path, stored_items, monkeypatch):
    before, left, write = stored_items(), [], X.sinks.write_bundles

    def watched(*args, **kwargs):
        left.append(sum(p.stat().st_size for table in stored_items() - before for p in table.rglob("*.parquet")))
        return write(*args, **kwargs)

    monkeypatch.setattr(X.sinks, "write_bundles", watched)
    X.export_bundles(spark, jobs.plan_for(spark, ROOT), str(tmp_path / "out"))
    assert len(left) == X.SLICES and left == sorted(set(left), reverse=True)
    assert 0 < left[-1] < left[0] / 2


def test_bundles_are_written_a_share_of_the_users_at_a_time(spark):
    plan = jobs.plan_for(spark, ROOT).materialise()
    slices = plan.slices()
    users = [{r.user_id for r in part.users.collect()} for part in slices]
    assert sum(map(len, users)) == len(set().union(*users)) == plan.users.count()
    for part, own in zip(slices, users):
        assert {r.user_id for r in part.facts.select("user_id").distinct().collect()} <= own
    assert sum(part.facts.count() for part in slices) == plan.facts.count()
    for part in slices:  # each reads only its own files
        assert "slice" in re.search(r"PartitionFilters: \[(.*?)\]", part.facts._jdf.queryExecution().executedPlan().toString())[1]


def test_an_export_leaves_no_shuffled_rows_on_disk(spark, tmp_path):
    def shuffled():
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in re.findall(r"shuffle_\d+_\d+_\d+\.data", found.mkString(" "))}

    plan, setting = jobs.plan_for(spark, ROOT), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, set_before = shuffled(), spark.conf.get(setting, None)
    X.export_bundles(spark, plan, str(tmp_path / "out"))
    until = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < until:  # Spark removes them in the background
        time.sleep(0.2)
    assert not shuffled() - before and spark.conf.get(setting, None) == set_before


def test_a_dump_exports_like_its_tables(spark, tmp_path, finished):
    dump = tmp_path / "dump"
    for table in TABLES[:-1]:
        spark.read.parquet(f"{ROOT}/{table}.parquet").repartition(2).write.parquet(f"{dump}/public.{'user' if table == 'app_user' else table}/1")
    (dump / "images").mkdir()
    for name, content in spark.read.parquet(f"{ROOT}/assets.parquet").collect():
        (dump / "images" / name).write_bytes(content)
    columns = ["user_id", "username", "n_items", "n_images", "n_missing"]
    got = jobs.dump_export(spark, str(dump), str(tmp_path / "out")).select(columns)
    want = finished[1].summary.select(columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    image = next((finished[0] / "unzipped").glob("*/images/*")).name
    os.remove(dump / "images" / image)
    (dump / "images" / image).mkdir()  # exists, but cannot be read as a file
    from ownerpack.sources.assets import read_named_files
    names = spark.createDataFrame([(image,), ("absent-1.png",)], "file_name string")
    with pytest.raises(Exception, match="(?i)directory"):
        read_named_files(names, str(dump / "images")).count()
    assert read_named_files(names.filter("file_name = 'absent-1.png'"), str(dump / "images")).count() == 0


def test_a_popular_image_comes_from_several_tasks(spark):
    pairs = spark.range(400).select(F.concat(F.lit("u"), "id").alias("user_id"), F.lit("all-1.png").alias("file_name")).union(
        spark.createDataFrame([("u1", "one-2.png"), ("u2", "gone-3.png")], "user_id string, file_name string"))
    assets = spark.createDataFrame([("all-1.png", bytearray(1000)), ("one-2.png", bytearray(5))], "file_name string, content binary")
    keep = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        rows = with_contents(pairs, assets, task_bytes=50_000).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in keep.items():
            spark.conf.set(k, v)
    assert Counter(r.file_name for r in rows) == {"all-1.png": 400, "one-2.png": 1}
    assert len({r.user_id for r in rows}) == 400 and all(len(r.content) == (1000 if r.file_name == "all-1.png" else 5) for r in rows)
    assert len({r.task for r in rows if r.file_name == "all-1.png"}) > 3


def test_every_archive_has_an_address_or_none(spark, finished):
    out, result = finished
    rng = random.Random(32)
    pieces = ["a", "B", "@", "@", ".org", " ", " ", "\n", "é"]
    users = [r.user_id for r in result.summary.select("user_id").collect()]
    text = {u: ["".join(rng.choices(pieces, k=rng.randrange(6))) if rng.random() < 0.9 else None for _ in range(2)] for u in users * 1}
    text[users[0]], text[users[1]] = ["x@Y.org ", None], ["none", " X@y.org"]

    class Plan:
        counts = spark.createDataFrame([(u, *t) for u, t in text.items()], "id string, email string, googleEmail string")

    def usable(s):
        s = (s or "").strip()
        return s if re.fullmatch(r"[^@\s]+@[^@\s]+", s) else None

    got = {r.user_id: r for r in X.mailing_list(result, Plan).collect()}
    addresses = {u: usable(a) or usable(b) for u, (a, b) in text.items()}
    assert got.keys() == addresses.keys() and (got[users[0]].source, got[users[1]].source) == ("email", "googleEmail")
    for u, address in addresses.items():
        n = sum((a or "").lower() == address.lower() for a in addresses.values()) if address else 0
        assert (got[u].address, got[u].n_same) == (address, n)
