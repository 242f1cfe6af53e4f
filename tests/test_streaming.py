"""Streams converge to the batch answers, across a stop and restart."""

from __future__ import annotations

import tempfile

from conftest import assert_same_rows, duck, snapshot_dir
from ownerpack.operators import counts
from ownerpack.sources.snapshot import snapshot_catalog
from ownerpack.streaming import links
from ownerpack.streaming.counts import counts_sink, current_counts, run_counts_stream
from ownerpack.streaming.links import run_broken_links_stream

ROOT = snapshot_dir("odd")


def _waves(spark, table, base, n=3):
    df = spark.read.parquet(f"{ROOT}/{table}.parquet")
    return [(i, part) for i, part in enumerate(df.randomSplit([1.0] * n, seed=5))]


def _run_counts(spark, recent_only):
    t = snapshot_catalog(spark, ROOT, register=False)
    base = tempfile.mkdtemp(prefix="stream-counts-")
    items = _waves(spark, "item", base)
    placements = _waves(spark, "challenge_item", base)
    result = None
    for (i, item_part), (_, placement_part) in zip(items, placements):
        item_part.write.parquet(f"{base}/item/w{i}")
        placement_part.write.parquet(f"{base}/challenge_item/w{i}")
        result = run_counts_stream(spark, t, f"{base}/item/*/*.parquet",
                                   f"{base}/challenge_item/*/*.parquet", f"{base}/out",
                                   f"{base}/checkpoint", recent_only=recent_only,
                                   max_files_per_trigger=1, batches_per_snapshot=2)
    # A restart with nothing new changes nothing.
    again = run_counts_stream(spark, t, f"{base}/item/*/*.parquet",
                              f"{base}/challenge_item/*/*.parquet", f"{base}/out",
                              f"{base}/checkpoint", recent_only=recent_only)
    assert sorted(again.collect()) == sorted(result.collect())
    return result


def test_lifetime_counts_stream(spark):
    assert_same_rows(_run_counts(spark, False), duck(ROOT),
                     counts.OWNER_COUNTS_WITH_CONTENT_SQL)


def test_recent_counts_stream(spark):
    assert_same_rows(_run_counts(spark, True), duck(ROOT), counts.RECENT_ITEM_COUNTS_SQL)


def test_snapshots_bound_what_is_read(spark, tmp_path):
    """Twelve batches over five users, with a stop in the middle of a snapshot."""
    out = str(tmp_path)
    schema = "id string, pool_items long, challenge_items long, num_items long"

    def batch(b):
        return spark.createDataFrame([(f"u{b % 5}", b, 1, b + 1), (f"u{(b + 1) % 5}", b, 2, b + 2)], schema)

    def latest(batches):
        want = {}
        for b in range(batches):
            want |= {r.id: tuple(r) for r in batch(b).collect()}
        return want

    write = counts_sink(spark, out, 3)
    for b in range(6):
        write(batch(b), b)
    # The job stops after part of the next snapshot and all of the batch were written.
    current_counts(spark, out, True).limit(2).selectExpr("*", "5L as batch_id").write.parquet(f"{out}/snapshots/6")
    batch(6).selectExpr("*", "6L as batch_id").write.parquet(f"{out}/changes/6")
    assert {r.id: tuple(r) for r in current_counts(spark, out, True).collect()} == latest(6)
    write = counts_sink(spark, out, 3)
    for b in range(6, 12):
        write(batch(b), b)
    got = current_counts(spark, out, True)
    assert {r.id: tuple(r) for r in got.collect()} == latest(12)
    files = got.inputFiles()
    assert all("/changes/9/" in f or "/snapshots/9/" in f for f in files)
    assert spark.read.parquet(f"{out}/snapshots/9").count() == 5


def test_broken_links_stream(spark):
    t = snapshot_catalog(spark, ROOT, register=False)
    base = tempfile.mkdtemp(prefix="stream-links-")
    result = None
    for i, part in _waves(spark, "item_revision", base):
        part.write.parquet(f"{base}/item_revision/w{i}")
        result = run_broken_links_stream(spark, t, f"{base}/item_revision/*/*.parquet",
                                         f"{base}/out", f"{base}/checkpoint",
                                         max_files_per_trigger=1)
    assert_same_rows(result, duck(ROOT), links.BROKEN_LINKS_SQL)
