"""Align the tokens of a text under two vocabularies.

Both vocabularies cut the same bytes, and every end that both sides share closes a
group. A batch of texts is aligned by array operations over all of its tokens, so the
work a token takes depends neither on how often its word recurs nor on the text's length.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerpack.llm.bpe import WORDS, byte_letters, default_vocabulary
from ownerpack.llm.shared import join_counted, python_tasks, stored
from ownerpack.llm.texthash import chunks

# Bits of a token id in a link; the others number the texts of a batch.
ID_BITS = 20


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class Side:
    """The tokens of some texts under one vocabulary: how many each text has, their ids, and where each ends in the joined texts."""

    count: np.ndarray
    ids: np.ndarray
    ends: np.ndarray


class Vocabulary:
    """How to encode texts, and the bytes of every token."""

    def __init__(self, tokens: list[bytes], encode):
        self.tokens, self.encode = pa.array(tokens, pa.large_binary()), encode
        self.size = np.array([len(t) for t in tokens])

    def side(self, ids: list[list[int]]) -> Side:
        flat = np.concatenate([np.zeros(0, np.int64), *[np.array(x, np.int64) for x in ids]])
        return Side(np.array([len(x) for x in ids], np.int64), flat, np.cumsum(self.size[flat]))

    def keeps(self, side: Side, texts: list[bytes]) -> list[bool]:
        """For each text, whether its tokens hold just its bytes."""
        joined = self.tokens.take(pa.array(side.ids)).buffers()[2]
        joined = joined.to_pybytes() if joined else b""
        ends = np.concatenate(([0], side.ends))[np.cumsum(side.count)].tolist()
        return [joined[i:j] == text for i, j, text in zip([0, *ends], ends, texts)]


def byte_vocabulary(definition: str) -> Vocabulary:
    """A byte-level BPE vocabulary from its JSON text; its special tokens are ordinary text."""
    import tiktoken
    spec, letters = json.loads(definition), byte_letters()
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    encoding = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(tokens, lambda texts: [encoding.encode_ordinary(" " + t) for t in texts])


def piece_vocabulary(model: bytes) -> Vocabulary:
    """A vocabulary of pieces with byte fallback; encoding puts a blank before each text."""
    import sentencepiece
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else
              pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]
    return Vocabulary(tokens, lambda texts: pieces.encode(texts, num_threads=1))


class Aligner:
    """Both vocabularies, and how their ids are written in groups."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = byte_vocabulary(definition), piece_vocabulary(model)
        # An id with what stands before it: A's inside a group, first in one, first in a text; B's inside a group, first in one.
        self.written = pa.array([before + str(i) for v, marks in ((self.a, (",", ";", "")), (self.b, (",", "|"))) for before in marks for i in range(len(v.size))])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, np.ndarray]:
        """For each text its numbers of tokens and groups, and the groups as text; then all links as (text, a, b) in one integer."""
        ids = [v.encode([t or "" for t in texts]) for v in (self.a, self.b)]
        a, b = self.a.side(ids[0]), self.b.side(ids[1])
        whole = [b" " + (t or "").encode() for t in texts]
        kept = [bool(t) and x and y for t, x, y in zip(texts, self.a.keeps(a, whole), self.b.keeps(b, whole))]
        if not all(kept):
            a, b = (v.side([x if keep else [] for x, keep in zip(side, kept)]) for v, side in zip((self.a, self.b), ids))
        text_ends = np.concatenate(([0], a.ends))[np.cumsum(a.count)]
        ends = np.zeros((2, int(text_ends.max(initial=0)) + 1), bool)
        for i, side in enumerate((a, b)):
            ends[i, side.ends] = True
        ended_a, ended_b = np.cumsum(ends, axis=1)  # tokens that end up to each byte
        shared = ends[0] & ends[1]
        ended = np.cumsum(shared)
        # Tokens of both sides overlap in the bytes between neighbouring ends of either side, and nowhere else.
        link = np.flatnonzero(ends[0] | ends[1])
        text = np.searchsorted(text_ends, link)
        links = text << 2 * ID_BITS | a.ids[ended_a[link - 1]] << ID_BITS | b.ids[ended_b[link - 1]]
        return a.count, b.count, np.diff(ended[text_ends], prepend=0), self.groups(a, b, np.flatnonzero(shared), ended), links

    def groups(self, a: Side, b: Side, shared: np.ndarray, ended: np.ndarray) -> pa.Array:
        """The groups of each text as text; they end at the bytes ``shared``, of which ``ended`` are up to each byte."""
        before_a, before_b = (np.concatenate(([0], np.searchsorted(side.ends, shared, "right"))) for side in (a, b))
        group_a, group_b = ended[a.ends - 1], ended[b.ends - 1]
        mark, first_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
        mark[before_a[:-1]], first_b[before_b[:-1]] = 1, 1
        mark[(np.cumsum(a.count) - a.count)[a.count > 0]] = 2
        order = np.zeros(len(a.ids) + len(b.ids), np.int64)
        order[np.arange(len(a.ids)) + before_b[group_a]] = a.ids + mark * len(self.a.size)
        order[np.arange(len(b.ids)) + before_a[group_b + 1]] = b.ids + 3 * len(self.a.size) + first_b * len(self.b.size)
        _, offsets, data = self.written.take(pa.array(order)).buffers()
        offsets = np.frombuffer(offsets, np.int32)[np.concatenate(([0], np.cumsum(a.count + b.count)))]
        return pa.StringArray.from_buffers(len(a.count), pa.py_buffer(offsets), data)


_loaded: dict[int, Aligner] = {}


def align(docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None) -> DataFrame:
    """Align both tokenizations of every text: row, doc_id, n_a, n_b, n_groups, groups, links.

    ``vocabulary`` is the path of a byte-level BPE definition in JSON (side A),
    ``pieces`` that of a piece model (side B). Both encode the text after a
    blank. ``groups`` is written as ``a1,a2|b1;a3|b2,b3``. ``links`` counts the
    overlapping token occurrences by their pair of ids, A's in the high bits.

    A text that is null or empty, or that one side does not keep byte for byte,
    has no tokens. Every input row gives one row, with a ``row`` number of its
    own whatever its id; other columns are ignored.
    """
    python_tasks(docs.sparkSession)
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as f, open(pieces or default_pieces(), "rb") as g:
        files = f.read(), g.read()
    files = docs.sparkSession.sparkContext.broadcast((hash(files), *files))

    def run(batches):
        key, *definitions = files.value
        aligner = _loaded.get(key) or _loaded.setdefault(key, Aligner(*definitions))
        for part in chunks(batches):
            n_a, n_b, n_groups, groups, links = aligner.align(part.column("text").to_pylist())
            links, times = np.unique(links, return_counts=True)
            offsets = np.searchsorted(links, np.arange(part.num_rows + 1) << 2 * ID_BITS).astype(np.int32)
            links = pa.StructArray.from_arrays([pa.array(links & (1 << 2 * ID_BITS) - 1), pa.array(times)], ["pair", "n"])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, (n_a, n_b, n_groups)), groups, pa.ListArray.from_arrays(offsets, links)],
                ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<pair:long,n:long>>")
            .withColumn("row", F.monotonically_increasing_id()))


def score_links(aligned: DataFrame) -> DataFrame:
    """How usual the links of every text are in the corpus: its columns but row and links, n_links, n_best, count_sum.

    The count of a pair of ids is the number of links that hold it in all texts.
    ``n_best`` counts the links whose pair has the highest count of its B id;
    ``count_sum`` adds up the counts of all links.
    """
    aligned = stored(aligned, "aligned")
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.pair", "link.n")
    counts = stored(links.groupBy("pair").agg(F.sum("n").alias("count")), "pairs")
    of_b = F.col("pair").bitwiseAND((1 << ID_BITS) - 1).alias("b")
    highest = counts.groupBy(of_b).agg(F.max("count").alias("highest"))
    counts = stored(counts.withColumn("b", of_b).join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "counts")
    scores = join_counted(links, counts, "pair", "inner", 24).groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    sums = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return aligned.join(scores, "row", "left").select(*[c for c in aligned.columns if c not in ("row", "links")], *sums)
