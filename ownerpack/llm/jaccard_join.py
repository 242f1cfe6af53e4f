"""Join texts whose sets of word shingles are similar (Jaccard), without missing a pair.

A size-aware join with a light and a heavy way to find candidates:

* All tasks use one order of shingles, common ones last. If two sets are
  similar enough, the first few elements of both must share elements: one if
  the prefix is as short as it can be, two if it is one longer, and so on.
* **Light** (small sets): every 2-element subset of the prefix becomes a key.
  Two shared elements are rare among unrelated texts, so the lists stay short.
* **Heavy** (large sets): the number of subsets grows with the square of the
  size, so single prefix elements are the keys, and their lists are scanned.
* The boundary between both is the size with the least total cost on the data.

Lists are not expanded into all pairs at once. First each text is compared with
the first text of its lists, which unites large groups of near copies at the
price of one comparison per text. Then only members of one list that are still
in different components are compared. The first key that two sets share comes before
all else they share, so its places in both orders bound the intersection. A bit
table per set bounds it as well: the differing bits of two tables are a lower
bound of the differing elements. The join of a list with itself tests both bounds,
with a short table, so that a passage shared by many texts that are not similar
yields few pairs. It also leaves out pairs that met in the list of an earlier key.
What is left is held against the full tables, and what passes is verified on the
whole sets.

A set that takes part in many pairs does not move once per pair. Sets whose
smallest candidate partner is the same form a family, which has one place; large
families are cut into chunks with a place each. A task verifies all pairs between
two places, so a set moves once for every place that holds partners of it.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ownerpack.llm.components import components
from ownerpack.llm.shared import join_counted, python_tasks, stored
from ownerpack.llm.texthash import chunks, mix, shingle_sets

SHINGLE_WORDS = 5
PERCENT = 80
# Cells of the table of approximate shingle counts that every task reads. Its
# size is fixed; more cells tell more shingles apart in a larger corpus.
CELLS = 1 << 20
_PARTS = 16
# Least bits of a set's parity table; larger sets have at least two bits an element.
_PARITY_BITS = 1024
# 64-bit words of the short table that the join of a list with itself compares.
_SKETCH_WORDS = _PARITY_BITS // 64
# Keys of a set that its list entries carry, to tell whether a pair met before.
_FIRST_KEYS = 16
# Shingles that a task should hold of one chunk of a family, 8 bytes each.
_CHUNK_SHINGLES = 8_000_000
# Sets above this size never take the light way, whatever the costs.
_MAX_LIGHT = 200


@dataclass(frozen=True)
class Prefixes:
    """What every task needs to choose the keys of a set."""

    level: np.ndarray
    light_size: int
    percent: int

    def keys(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The keys of a set, and how many elements it can share with a set whose first common key this is."""
        n = len(shingles)
        needed = -(-self.percent * n // 100)
        level = self.level[(shingles >> np.uint64(20)) % np.uint64(len(self.level))]
        ordered = shingles[np.argsort(level, kind="stable")]
        found, most = [], []
        if n <= self.light_size:
            head = ordered[:n - needed + 2]
            i, j = np.triu_indices(len(head), 1)
            low, high = np.minimum(head[i], head[j]), np.maximum(head[i], head[j])
            found.append(mix(low * np.uint64(3) + mix(high)))
            most.append(n - j + 1)
        if n * 100 > self.light_size * self.percent:
            found.append(ordered[:n - needed + 1])
            most.append(n - np.arange(len(found[-1])))
        return np.concatenate(found), np.concatenate(most)


def light_boundary(sizes: dict[int, int], repetition: float, percent: int) -> int:
    """The largest set size to enumerate, by the number of keys written and list entries read.

    ``repetition`` says how many times longer a scanned list is than it would
    be if no text repeated another.
    """
    def subsets(n):
        p = n - -(-percent * n // 100) + 2
        return p * (p - 1) / 2

    def scans(n):
        return (n - -(-percent * n // 100) + 1) * (1 + repetition)

    def cost(x):
        return (sum(c * subsets(n) for n, c in sizes.items() if n <= x)
                + sum(c * scans(n) for n, c in sizes.items() if n * 100 > x * percent))

    # Sets of up to 4 elements have no similar, different partner, so 4 is free.
    return min(range(4, _MAX_LIGHT + 1), key=cost)


def _parity(shingles: np.ndarray) -> bytes:
    """For each of some cells, whether an odd number of elements falls in it.

    Elements that two sets share cancel out, so their tables differ in at most
    as many bits as the sets differ in elements. Sizes are powers of two, which
    lets a larger table be folded to the size of a smaller one.
    """
    bits = max(_PARITY_BITS, 1 << (2 * len(shingles) - 1).bit_length())
    cells = ((shingles >> np.uint64(24)) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=bits) & 1).tobytes()


def _least_difference(x: bytes, y: bytes) -> int:
    """In how many elements at least the sets of two parity tables differ."""
    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    size = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(t.reshape(-1, size), axis=0) for t in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def _sketch(parity: bytes) -> np.ndarray:
    """A parity table folded to ``_SKETCH_WORDS`` words."""
    return np.bitwise_xor.reduce(np.frombuffer(parity, np.int64).reshape(-1, _SKETCH_WORDS), axis=0)


def _may_match(percent: int) -> Column:
    """Whether the sketches of entries ``l`` and ``r`` differ in few enough bits for their sets to be similar."""
    differ = " + ".join(f"bit_count(l.sketch[{i}] ^ r.sketch[{i}])" for i in range(_SKETCH_WORDS))
    return F.expr(f"{100 + percent} * ({differ}) <= {100 - percent} * (l.n + r.n)")


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether two entries of one list allow their sets to be similar, by size ``n`` and ``most`` shared elements."""
    return F.expr(f"{100 + percent} * least({x}most, {y}most) >= {percent} * ({x}n + {y}n)")


def _with_earlier_keys(entries: DataFrame) -> DataFrame:
    """Add ``earlier``: which of the first keys of its set come before the key of an entry.

    Two entries of one list whose earlier keys overlap stand for a pair that
    also meets at the first key it shares, where the bound by ``most`` is the
    right one. Only a few keys are looked at, so a pair can still meet more than
    once, but never less. An id with several ``texts`` has no earlier keys, as
    those of one text say nothing about another.
    """
    own = Window.partitionBy("doc_id")
    first = F.when((F.col("place") <= _FIRST_KEYS) & (F.col("texts") == 1), F.struct("most", "key"))
    return (entries.withColumn("place", F.row_number().over(own.orderBy(F.desc("most"))))
            .withColumn("first", F.collect_list(first).over(own))
            .withColumn("earlier", F.expr("transform(filter(first, x -> x.most > most), x -> x.key)"))
            .drop("place", "first", "texts"))


def _profile(shingle_words: int):
    """Per text: set size and fingerprint. Per task: approximate counts of all shingles."""
    def run(batches):
        counts = np.zeros(CELLS, np.uint32)
        for part in chunks(batches):
            size, one, two, parity, sketch = [], [], [], [], []
            seen = []
            for s in shingle_sets(part.column("text"), shingle_words):
                size.append(len(s))
                one.append(int(s.sum(dtype=np.uint64)))
                two.append(int(mix(s ^ np.uint64(0x5555)).sum(dtype=np.uint64)))
                parity.append(_parity(s))
                sketch.append(_sketch(parity[-1]))
                seen.append(s)
            cells = (np.concatenate(seen) >> np.uint64(20)) % np.uint64(CELLS)
            counts += np.bincount(cells.astype(np.int64), minlength=CELLS).astype(np.uint32)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(size, pa.int64()),
                pa.array(np.array(one, np.uint64).view(np.int64)),
                pa.array(np.array(two, np.uint64).view(np.int64)),
                pa.array(parity, pa.binary()), pa.array(sketch, pa.list_(pa.int64())),
                pa.nulls(len(size), pa.int32()), pa.nulls(len(size), pa.binary())],
                ["doc_id", "n_shingles", "one", "two", "parity", "sketch", "part", "counts"])
        if counts.any():
            packed = [zlib.compress(x.tobytes(), 1) for x in np.split(counts, _PARTS)]
            none = pa.nulls(_PARTS, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, none, none, none, pa.nulls(_PARTS, pa.binary()), pa.nulls(_PARTS, pa.list_(pa.int64())),
                 pa.array(range(_PARTS), pa.int32()), pa.array(packed, pa.binary())],
                ["doc_id", "n_shingles", "one", "two", "parity", "sketch", "part", "counts"])
    return run


def _sum_counts(batches):
    """Add up the count tables of all tasks, part by part."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts = np.frombuffer(zlib.decompress(packed.as_py()), np.uint32)
            total[part] = total.get(part, 0) + counts.astype(np.int64)
    if total:
        yield pa.RecordBatch.from_arrays(
            [pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
            ["part", "counts"])


def _similar_pairs(texts: DataFrame, tables: DataFrame, pairs: DataFrame,
                   shingle_words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole shingle sets reach the similarity."""
    def plausible(batches):
        for batch in batches:
            differ = np.array([_least_difference(x.as_py(), y.as_py())
                               for x, y in zip(batch.column("x"), batch.column("y"))], np.int64)
            total = batch.column("n").to_numpy()
            keep = differ * (100 + percent) <= (100 - percent) * total
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    def sets(batches):
        for part in chunks(batches):
            found = [s.tobytes() for s in shingle_sets(part.column("text"), shingle_words)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.binary())],
                                             ["doc_id", "shingles"])

    def similar(x, y):
        both = np.sort(np.concatenate((x, y)))
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * shared >= percent * (len(x) + len(y) - shared)

    def verify(moved, candidates):
        found = defaultdict(list)  # an id can stand for several texts
        for i, x in zip(moved.column("doc_id").to_pylist(), moved.column("shingles")):
            found[i].append(np.frombuffer(x.as_buffer(), np.uint64))
        keep = [any(similar(x, y) for x in found[a] for y in found[b])
                for a, b in zip(candidates.column("a").to_pylist(), candidates.column("b").to_pylist())]
        return candidates.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(
        pairs.join(tables.select(F.col("doc_id").alias("a"), F.col("parity").alias("x"), F.col("n_shingles").alias("n")), "a")
        .join(tables.select(F.col("doc_id").alias("b"), F.col("parity").alias("y"), F.col("n_shingles").alias("m")), "b")
        .select("a", "b", "x", "y", F.expr("n + m").alias("n"))
        .mapInArrow(plausible, "a long, b long"), "plausible")
    sizes = tables.groupBy(F.col("doc_id").alias("node")).agg(F.sum("n_shingles").alias("n_shingles"))
    families = stored(
        pairs.union(pairs.select("b", "a")).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        .join(sizes, "node").select("node", "n_shingles", F.least("node", "least").alias("family")), "families")
    groups = (families.agg(F.sum("n_shingles")).first()[0] or 0) // _CHUNK_SHINGLES + 1
    cuts = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / _CHUNK_SHINGLES).alias("chunks"))
    places = stored(families.join(cuts, "family").select("node", F.struct(
        F.pmod(F.xxhash64("family"), F.lit(groups)).alias("group"),
        F.pmod(F.xxhash64("node"), "chunks").alias("chunk")).alias("place")), "places")
    pairs = stored(
        pairs.join(places.select(F.col("node").alias("a"), F.col("place").alias("x")), "a")
        .join(places.select(F.col("node").alias("b"), F.col("place").alias("y")), "b")
        .select("a", "b", F.struct(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).alias("cell")), "placed")
    wanted = stored(pairs.select("cell", F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    found = (join_counted(texts, places.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
             .mapInArrow(sets, "doc_id long, shingles binary"))
    return (wanted.join(found, "doc_id").groupBy("cell")
            .cogroup(pairs.groupBy("cell")).applyInArrow(verify, "a long, b long"))


def similar_texts(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group texts by shared word shingles: doc_id, n_shingles, component_id.

    Two texts link when their sets of shingles have an intersection of at least
    ``percent`` per cent of their union. ``component_id`` is the smallest
    ``doc_id`` reachable by links, the row's own included.

    A text with fewer words than a shingle has its whole word sequence as one
    element. A null, empty or blank text has no elements and links with
    nothing. Rows without a ``doc_id`` are left out; an id that occurs twice
    stands for one text per row, all in the component of the id. Other columns
    of ``docs`` are ignored.
    """
    python_tasks(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    profile = stored(texts.mapInArrow(
        _profile(shingle_words),
        "doc_id long, n_shingles long, one long, two long, parity binary, sketch array<long>, part int, counts binary"), "profile")
    sizes = profile.filter("part is null").select("doc_id", "n_shingles", "one", "two", "parity", "sketch")

    # Texts with equal sets are one class, of which only the first text goes on.
    same_set = ["n_shingles", "one", "two"]
    firsts = sizes.filter("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("first_id"))
    classes = stored(sizes.drop("parity", "sketch").join(firsts, same_set, "left")
                     .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "classes")
    copies = stored(classes.filter("doc_id <> first_id or n_shingles = 0").select("doc_id").distinct(), "copies")
    distinct_texts = join_counted(texts, copies, "doc_id", "left_anti")

    prefixes = _choose_prefixes(profile, classes, percent)
    shared = docs.sparkSession.sparkContext.broadcast(prefixes)

    def keys(batches):
        for part in chunks(batches):
            found, most, size = [], [], []
            for s in shingle_sets(part.column("text"), shingle_words):
                key, bound = shared.value.keys(s)
                found.append(key)
                most.append(bound)
                size.append(len(s))
            count = [len(x) for x in found]
            ids = np.repeat(part.column("doc_id").to_numpy(), count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), pa.array(ids),
                 pa.array(np.repeat(np.array(size, np.int64), count)), pa.array(np.concatenate(most))],
                ["key", "doc_id", "n", "most"])

    lists = Window.partitionBy("key")
    entries = stored(distinct_texts.mapInArrow(keys, "key long, doc_id long, n long, most long")
                     .select("key", "doc_id", "n", "most",
                             F.min(F.struct("doc_id", "n", "most")).over(lists).alias("head"),
                             F.max("doc_id").over(lists).alias("last"))
                     .filter("head.doc_id < last").select("key", "doc_id", "n", "most", "head"), "entries")
    tried = stored(entries.filter("doc_id <> head.doc_id").filter(_may_link("", "head.", percent))
                   .select(F.col("head.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct(), "tried")
    links = stored(_similar_pairs(texts, sizes, tried, shingle_words, percent), "similar")
    groups = stored(components(links), "groups")

    # What is left: members of one list that the first comparison did not unite.
    labelled = (entries.join(groups, entries.doc_id == groups.node, "left")
                .select("key", "doc_id", "n", "most", F.coalesce("component", "doc_id").alias("label")))
    open_keys = (labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                 .filter("low < high").select("key"))
    sketches = sizes.select("doc_id", "sketch", F.count("*").over(Window.partitionBy("doc_id")).alias("texts"))
    rest = stored(_with_earlier_keys(labelled.join(open_keys, "key").join(sketches, "doc_id")), "rest")
    left, right = rest.alias("l"), rest.alias("r")
    more = (left.join(right, F.expr("l.key = r.key and l.doc_id < r.doc_id and l.label <> r.label"))
            .filter(_may_link("l.", "r.", percent)).filter(_may_match(percent))
            .filter(~F.arrays_overlap("l.earlier", "r.earlier"))
            .select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b")).distinct()
            .join(tried, ["a", "b"], "left_anti"))
    more = _similar_pairs(texts, sizes, more, shingle_words, percent)
    groups = components(links.union(more))

    return (classes.join(groups, classes.first_id == groups.node, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")))


def _choose_prefixes(profile: DataFrame, classes: DataFrame, percent: int) -> Prefixes:
    """The common order of shingles and the light boundary, from counts over all texts."""
    parts = (profile.filter("part is not null").select("part", "counts")
             .repartition(_PARTS, "part").mapInArrow(_sum_counts, "part int, counts binary").collect())
    counts = np.zeros(CELLS, np.int64)
    for part, packed in parts:
        counts[part * (CELLS // _PARTS):(part + 1) * (CELLS // _PARTS)] = np.frombuffer(packed, np.int64)
    even = max(counts.mean(), 1.0)
    level = np.clip(np.floor(4 * np.log2(np.maximum(counts / even, 1.0))), 0, 250).astype(np.uint8)
    repetition = float((counts.astype(float) ** 2).sum() / max(counts.sum(), 1) / even)
    small = (classes.filter(F.col("n_shingles").between(1, _MAX_LIGHT * 2)).filter("doc_id = first_id")
             .groupBy("n_shingles").count().collect())
    return Prefixes(level, light_boundary(dict(map(tuple, small)), repetition, percent), percent)
