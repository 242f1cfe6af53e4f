"""Remove long passages that occur more than once in a corpus, byte for byte.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else is removed. Instead of a suffix order of all bytes, which would need many
times the corpus in disk, the strings are compared in two steps:

1. Each string of ``length`` bytes has an *anchor*: the block of half its length
   with the smallest hash inside it. Equal strings have equal anchors at the same
   distance, and neighbouring strings mostly share theirs, so a text is a chain of
   short *runs* of strings with one anchor. Runs that occur twice as a whole are
   repeated; runs whose anchor occurs nowhere else are not.
2. Only runs that share an anchor but differ, at the edges of repeated passages,
   are compared string by string.

Both steps are aggregations and joins on hashes of 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerpack.llm.shared import FILTER_BITS, IdFilter, join_counted, python_tasks, stored
from ownerpack.llm.texthash import Texts, chunks, prefix_sums, range_hash

REPEAT_BYTES = 400


def _window_min(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbouring values, in a fixed number of passes."""
    n = len(values)
    padded = np.full(-(-n // size) * size, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, size)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n - size + 1], forward[size - 1:n])


class Runs:
    """The runs of neighbouring strings with one anchor, over a batch of texts."""

    def __init__(self, texts: Texts, length: int):
        data, bounds = texts.data, texts.bounds
        self.length = length
        none = np.zeros(0, np.int64)
        self.first = self.count = self.text = none
        self.anchor = self.run = none.astype(np.uint64)
        fits = np.diff(bounds) >= length
        if not fits.any():
            return
        self.sums = prefix_sums(data)
        block = length // 2
        start = np.arange(len(data) - block + 1)
        hashes = range_hash(self.sums, start, start + block)
        # High bits decide; of equal hashes, the leftmost block wins.
        rank = (hashes & np.uint64(0xFFFFFFFF00000000)) | start.astype(np.uint64)
        place = (_window_min(rank, length - block + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        step = np.zeros(len(place) + 1, np.int8)
        np.add.at(step, bounds[:-1][fits], 1)
        np.add.at(step, bounds[1:][fits] - length + 1, -1)
        valid = np.flatnonzero(np.cumsum(step[:-1]))
        place = place[valid]
        new = np.ones(len(valid), bool)
        new[1:] = (place[1:] != place[:-1]) | (np.diff(valid) != 1)
        at = np.flatnonzero(new)
        self.first = valid[at]
        self.count = np.diff(np.append(at, len(valid)))
        self.text = np.searchsorted(bounds, self.first, side="right") - 1
        self.anchor = hashes[place[at]]
        self.run = range_hash(self.sums, self.first, self.first + self.count - 1 + length)


def _may_match(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose hash is not in ``wanted``, to spare the shuffle of a join."""
    slot = F.shiftright(column, 5).bitwiseAND(FILTER_BITS - 1)
    maybe = rows.sparkSession.sparkContext.broadcast(IdFilter(wanted.select(slot)))

    def matching(batches):
        for batch in batches:
            slot = (batch.column(column).to_numpy() >> 5) & (FILTER_BITS - 1)
            yield batch.filter(pa.array(maybe.value.test(slot)))

    return rows.mapInArrow(matching, rows.schema)


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Cut repeated passages out of texts: doc_id, n_bytes, spans, kept.

    ``spans`` lists the removed byte ranges (start, end exclusive), merged and
    in order; ``kept`` holds the remaining UTF-8 bytes. Strings are judged on
    the input, not on what is left, and never cross texts. All occurrences go,
    the first one included.

    A null text counts as empty; texts shorter than ``length`` stay whole. Every
    input row gives one row, whatever its id; other columns are ignored.
    """
    python_tasks(docs.sparkSession)
    # What is removed follows from the text alone, so rows are told apart by its digest, not by their ids.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "digest", F.xxhash64("text"))

    # Whole copies need no search: of each group only the text with the smallest id goes on.
    copied = stored(texts.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"), F.max(F.octet_length("text")).alias("size"))
                    .filter("n > 1"), "copied")
    distinct_texts = join_counted(texts, copied.select("digest", "first_id"), "digest", "left").filter(
        "first_id is null or doc_id = first_id").select("digest", "text")

    def runs(batches):
        for part in chunks(batches):
            r = Runs(texts := Texts(part.column("text")), length)
            yield pa.RecordBatch.from_arrays([
                pa.array(r.anchor.view(np.int64)), pa.array(r.run.view(np.int64)),
                pa.array(part.column("digest").to_numpy()[r.text]),
                pa.array(r.first - texts.bounds[r.text]), pa.array(r.count)],
                ["anchor", "run", "digest", "start", "n"])

    found = stored(distinct_texts.mapInArrow(runs, "anchor long, run long, digest long, start long, n long"), "runs")
    kinds = found.groupBy("anchor", "run").agg(F.count("*").alias("times"))
    shared = stored(kinds.groupBy("anchor").agg(F.sum("times").alias("times"), F.count("*").alias("kinds"))
                    .filter("times > 1"), "anchors")
    candidates = stored(_may_match(found, shared, "anchor")
                        .join(shared.select("anchor", "kinds"), "anchor"), "candidates")
    kinds = stored(candidates.groupBy("anchor", "run")
                   .agg(F.count("*").alias("times"), F.min(F.struct("digest", "start")).alias("head")), "kinds")
    judged = stored(candidates.join(kinds, ["anchor", "run"]), "judged")
    repeated_runs = judged.filter("times > 1").select("digest", "start", F.expr(f"start + n - 1 + {length}").alias("end"))

    # At the edges of passages: one run of each kind, string by string.
    edges = judged.filter("kinds > 1 and head = struct(digest, start)")
    slot = F.expr(f"(shiftright(run, 5) ^ digest ^ shiftleft(start, 7)) & {FILTER_BITS - 1}")
    wanted = docs.sparkSession.sparkContext.broadcast(IdFilter(edges.select(slot)))

    def strings(batches):
        for part in chunks(batches):
            r = Runs(texts := Texts(part.column("text")), length)
            ids = part.column("digest").to_numpy()[r.text]
            start = r.first - texts.bounds[r.text]
            slot = ((r.run.view(np.int64) >> 5) ^ ids ^ (start << 7)) & (FILTER_BITS - 1)
            pick = np.flatnonzero(wanted.value.test(slot))
            if not len(pick):
                continue
            count = r.count[pick]
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            first = np.repeat(r.first[pick], count) + step
            yield pa.RecordBatch.from_arrays([
                pa.array(range_hash(r.sums, first, first + length).view(np.int64)),
                pa.array(np.repeat(ids[pick], count)), pa.array(np.repeat(start[pick], count) + step)],
                ["string", "digest", "start"])

    compared = stored(distinct_texts.mapInArrow(strings, "string long, digest long, start long"), "strings")
    twice = stored(compared.groupBy("string").count().filter("count > 1").select("string"), "twice")
    repeated_strings = (_may_match(compared, twice, "string").join(twice, "string")
                        .select("digest", "start", F.expr(f"start + {length}").alias("end")))
    spans = (repeated_runs.union(repeated_strings)
             .union(copied.filter(f"size >= {length}").select("digest", F.lit(0).cast("long"), F.col("size").cast("long")))
             .groupBy("digest").agg(F.collect_list(F.struct("start", "end")).alias("found")))

    def cut(batches):
        for part in chunks(batches):
            all_spans, kept = [], []
            for text, found in zip(part.column("text"), part.column("found")):
                data = text.as_buffer().to_pybytes()
                spans = _merged(found)
                edges = [0, *(x for s in spans for x in s), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                all_spans.append([{"start": a, "end": b} for a, b in spans])
            spans = pa.array(all_spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            sizes = pa.array(np.diff(Texts(part.column("text")).bounds))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, spans, pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "spans", "kept"])

    return (texts.join(spans, "digest", "left")
            .mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"))


def _merged(found: pa.ListScalar) -> list[tuple[int, int]]:
    """Overlapping or touching ranges as one, in order."""
    if not found.is_valid:
        return []
    start, end = (found.values.field(i).to_numpy() for i in (0, 1))
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.ones(len(start), bool)
    new[1:] = start[1:] > reach[:-1]
    at = np.flatnonzero(new)
    return list(zip(start[at].tolist(), reach[np.append(at[1:], len(start)) - 1].tolist()))
