"""Byte-pair encoding and decoding with forced boundaries.

A pair of neighbouring bytes that stands inside no token of the vocabulary is a
certain cut: no merge can ever cross it. Words are cut there, each fragment is
encoded on its own, and the ids are put together. Fragments recur all the time,
so each task keeps the ids of those it has seen.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerpack.llm.shared import python_tasks
from ownerpack.llm.texthash import chunks

# How a byte-level vocabulary splits text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Fragments of more tokens are merged in sweeps, whose number does not grow with their length.
_LONG = 100
# A task forgets the words it has seen when it holds this many.
_MAX_SEEN = 250_000


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write every byte as one visible character."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe(dict):
    """A vocabulary; as a dict it holds the ids of words seen, as 32-bit integers in bytes."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, i in vocabulary.items():
            if token not in special:
                self.tokens[i] = bytes(letters[c] for c in token)
        self.inside = {pair for token in self.tokens for pair in zip(token, token[1:])}
        self.merges = {}
        for rank, pair in enumerate(merges):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[a], vocabulary[b]] = rank << 32 | vocabulary[a + b]
        self.bytes = [vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.special = {text: np.int32(i).tobytes() for text, i in special.items()}
        for text, i in special.items():
            self.tokens[i] = text.encode()
        self.outside = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.words = regex.compile(WORDS)

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        pairs = list(zip(data, data[1:]))
        if self.inside.issuperset(pairs):
            ids = self.merge(data)
        else:
            cuts = [0, *(i for i, pair in enumerate(pairs, 1) if pair not in self.inside), len(data)]
            ids = [i for a, b in zip(cuts, cuts[1:]) for i in self.merge(data[a:b])]
        if len(self) >= _MAX_SEEN:
            self.clear()
        found = self[word] = np.array(ids, np.int32).tobytes()
        return found

    def merge(self, fragment: bytes) -> list[int]:
        """Join the two neighbours of the best rank, the first ones of equals, until none can be joined."""
        ids = [self.bytes[b] for b in fragment]
        get, none = self.merges.get, 1 << 62
        ranks = [get(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != none:
            if len(ids) > _LONG:  # all such neighbours in one sweep
                joined, at = [], 0
                while at < len(ids):
                    hit = at < len(ranks) and ranks[at] == best
                    joined.append(best & 0xFFFFFFFF if hit else ids[at])
                    at += 1 + hit
                ids = joined
                ranks = [get(pair, none) for pair in zip(ids, ids[1:])]
                continue
            at = ranks.index(best)
            ids[at:at + 2] = [best & 0xFFFFFFFF]
            del ranks[at]
            if at:
                ranks[at - 1] = get((ids[at - 1], ids[at]), none)
            if at < len(ranks):
                ranks[at] = get((ids[at], ids[at + 1]), none)
        return ids

    def encode(self, text: str) -> np.ndarray:
        parts = self.outside.split(text) if self.outside else [text]
        return np.frombuffer(b"".join(
            self.special[p] if i % 2 else b"".join(map(self.__getitem__, self.words.findall(p)))
            for i, p in enumerate(parts)), np.int32)

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.tokens[i] for i in ids]).decode("utf-8", "replace")


_loaded: dict[int, ByteBpe] = {}


def _vocabulary(definition) -> ByteBpe:
    """The vocabulary of a broadcast definition, built once in each Python worker."""
    if definition.value[0] not in _loaded:
        _loaded[definition.value[0]] = ByteBpe(definition.value[1])
    return _loaded[definition.value[0]]


def _share(df: DataFrame, path: str | None):
    python_tasks(df.sparkSession)
    with open(path or default_vocabulary(), encoding="utf-8") as f:
        text = f.read()
    return df.sparkSession.sparkContext.broadcast((hash(text), text))


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every whole text: doc_id, ids.

    ``vocabulary`` is the path of a byte-level BPE definition in JSON, read on
    the machine that plans the job. Strings of its special tokens become those
    tokens; none are added. A null text counts as empty and has no ids. Every
    input row gives one row; other columns of ``docs`` are ignored.
    """
    definition = _share(docs, vocabulary)

    def run(batches):
        bpe = _vocabulary(definition)
        for part in chunks(batches):
            ids = [bpe.encode(t or "") for t in part.column("text").to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(offsets, np.concatenate(ids))], ["doc_id", "ids"])
        bpe.clear()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Texts of token ids: doc_id, ids, text. Null ids give an empty text."""
    definition = _share(encoded, vocabulary)

    def run(batches):
        bpe = _vocabulary(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [bpe.decode(i.values.to_numpy().tolist() if i.is_valid else []) for i in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
