"""Find near copies among embeddings by hashing them to lattice points.

Each table projects the vectors to 8 random dimensions and names them by the
nearest points of the E8 lattice, the densest packing there. A vector is filed
under its own cell and the next nearest ones, so close vectors meet even across
a border. Those that meet in a cell are compared by cosine in double precision.

Copies are compared once for all. A crowded cell is split into blocks, and every
pair of blocks is a task of its own. Tasks pass on link counts and one spanning
tree per block instead of single links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerpack.llm.components import components
from ownerpack.llm.shared import python_tasks, stored
from ownerpack.llm.texthash import mix

COSINE = 0.95
# Of 40,000 random pairs with cosines from 0.95 to 0.97, all met in these cells; with 2 in each table, 0.8% did not.
TABLES = 6
CELLS = 4
# Lattice spacings per unit of projected distance.
SCALE = 2.3
SEED = 29
# Vectors in one block of a crowded cell.
BLOCK = 1_000


def _round_even(x: np.ndarray, second: bool) -> np.ndarray:
    """Nearest integer points with an even sum; ``second``: the next nearest.

    Where rounding gives an odd sum, one coordinate has to change: that with the
    largest offset, or the second largest. Elsewhere the next point changes both.
    """
    near = np.rint(x)
    off = x - near
    order = np.argsort(-np.abs(off), axis=1)
    rows = np.arange(len(x))
    odd = near.sum(axis=1) % 2 == 1
    for rank in range(2):
        at = order[:, rank]
        near[rows, at] += np.where(np.where(odd, rank == second, second), np.where(off[rows, at] >= 0, 1.0, -1.0), 0.0)
    return near


def nearest_cells(x: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` (up to 4) nearest lattice points found, in doubled coordinates: (rows, count, 8).

    E8 holds the integer points with an even sum, and the same shifted by a half.
    """
    found = np.stack([2 * _round_even(x, s) for s in (False, True)]
                     + [2 * _round_even(x - 0.5, s) + 1 for s in (False, True)], axis=1)
    distance = ((found / 2 - x[:, None]) ** 2).sum(axis=2)
    order = np.argsort(distance, axis=1, kind="stable")[:, :count]
    return np.take_along_axis(found, order[:, :, None], axis=1)


def cell_keys(unit: np.ndarray, tables: int = TABLES, cells: int = CELLS) -> np.ndarray:
    """Hashes of the cells of unit vectors in all tables: (rows, tables * cells)."""
    random = np.random.default_rng(SEED + unit.shape[1])
    factors = mix(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)
    keys = []
    for table in range(tables):
        axes = random.standard_normal((unit.shape[1], 8)) / np.sqrt(8)
        points = nearest_cells(unit @ axes * SCALE, cells).astype(np.int64).view(np.uint64)
        keys.append(mix((points * factors).sum(axis=2, dtype=np.uint64) + np.uint64(table)))
    return np.concatenate(keys, axis=1).view(np.int64)


def _file(batches):
    """Valid vectors in double precision and of length one, with their cells."""
    for batch in batches:
        ids, weights, units, keys = [], [], [], []
        by_size: dict[int, list[int]] = {}
        vectors = [None if v is None or None in v else np.array(v, np.float64) for v in batch.column("embedding").to_pylist()]
        for i, v in enumerate(vectors):
            if v is not None and len(v) and np.isfinite(v).all() and v.any():
                by_size.setdefault(len(v), []).append(i)
        for rows in by_size.values():
            unit = np.stack([vectors[i] for i in rows])
            unit /= np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            ids += batch.column("vec_id").take(pa.array(rows)).to_pylist()
            weights += batch.column("weight").take(pa.array(rows)).to_pylist()
            units += [u.tobytes() for u in unit]
            keys += cell_keys(unit).tolist()
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(weights, pa.int64()), pa.array(units, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["vec_id", "weight", "unit", "cells"])


def _trees(linked: np.ndarray) -> np.ndarray:
    """For each row of a link matrix, the first row that it is connected to."""
    label = np.arange(len(linked))
    while True:
        after = np.where(linked, label[None, :], len(label)).min(axis=1)
        after = np.minimum(label, after)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def _compare(key: int, left, right, cosine: float):
    """Links between two blocks of one cell: ids, weights of their links, ids of their trees."""
    ids, weight, unit, cells = (np.concatenate(x) if right is not left else x[0] for x in zip(left, right))
    order = np.argsort(ids)
    linked = unit @ unit.T >= cosine
    np.fill_diagonal(linked, False)
    if right is not left:
        side = np.arange(len(ids)) < len(left[0])
        linked &= side[:, None] != side[None, :]
    # Of the cells in which two vectors meet, only the smallest counts their link.
    a, b = np.nonzero(np.triu(linked))
    total = np.zeros(len(ids), np.int64)
    for at in range(0, len(a), 100_000):
        i, j = a[at:at + 100_000], b[at:at + 100_000]
        common = (cells[i][:, :, None] == cells[j][:, None, :]).any(axis=2)
        counts = np.where(common, cells[i], np.iinfo(np.int64).max).min(axis=1) == key
        np.add.at(total, i[counts], weight[j[counts]])
        np.add.at(total, j[counts], weight[i[counts]])
    tree = ids[order][_trees(linked[np.ix_(order, order)])]
    return ids[order], total[order], tree


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Group near copies: vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors with at least this cosine that were
    found; ``component_id`` is the smallest id reachable by links, the row's own
    included, and ``kept`` marks the row that has it.

    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing, and so do those of different sizes. Ids must be unique;
    rows without one are left out. Other columns are ignored.
    """
    python_tasks(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter("vec_id is not null")
    digest = F.sha2(F.to_json(F.struct("embedding")), 256)
    named = stored(vectors.withColumn("digest", digest), "vectors")
    classes = stored(named.groupBy("digest").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("weight")), "classes")
    members = named.select("vec_id", "digest").join(classes, "digest")
    filed = stored(named.join(classes.withColumnRenamed("first_id", "vec_id"), ["digest", "vec_id"])
                   .select("vec_id", "weight", "embedding")
                   .mapInArrow(_file, "vec_id long, weight long, unit binary, cells array<long>"), "filed")

    entries = stored(filed.select("vec_id", F.explode(F.array_distinct("cells")).alias("cell")), "entries")
    crowds = stored(entries.groupBy("cell").count().filter("count > 1")
                    .select("cell", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "crowds")
    placed = (entries.join(crowds, "cell").withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select("vec_id", "cell", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(batches):
        held, now = [], None

        def links():
            cell, low, high = now
            parts: dict[tuple[int, int], list] = {}
            for own, *row in held:
                parts.setdefault((own, len(row[2])), []).append(row)
            blocks = {}
            for part, rows in parts.items():
                ids, weights, units, cells = zip(*rows)
                blocks[part] = (np.array(ids), np.array(weights), np.frombuffer(b"".join(units)).reshape(len(rows), -1), np.array(cells))
            for size in {size for _, size in blocks}:
                if (low, size) in blocks and (high, size) in blocks:
                    ids, total, tree = _compare(cell, blocks[low, size], blocks[high, size], cosine)
                    keep = (total > 0) | (tree != ids)
                    if keep.any():
                        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (ids, total, tree)], ["vec_id", "links", "tree"])

        for batch in batches:
            for cell, low, high, own, *row in zip(*[c.to_pylist() for c in batch.columns]):
                if (cell, low, high) != now:
                    if held:
                        yield from links()
                    held, now = [], (cell, low, high)
                held.append((own, *row))
        if held:
            yield from links()

    found = stored(placed.join(filed, "vec_id").select("cell", "low", "high", "own", "vec_id", "weight", "unit", "cells")
                   .repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
                   .mapInArrow(compare, "vec_id long, links long, tree long"), "found")
    groups = components(found.filter("vec_id <> tree").select(F.col("vec_id").alias("a"), F.col("tree").alias("b")))
    totals = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    valid = (filed.select("vec_id").join(totals, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
             .select(F.col("vec_id").alias("first_id"), F.coalesce("links", F.lit(0)).alias("links"), "component"))
    links = F.when(F.col("links").isNull(), 0).otherwise(F.col("links") + F.col("weight") - 1)
    component = F.when(F.col("links").isNull(), F.col("vec_id")).otherwise(F.coalesce("component", "first_id"))
    return (members.join(valid, "first_id", "left")
            .select("vec_id", links.cast("long").alias("n_links"), component.alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
