"""Find personal data in texts, and the words that give it away.

Addresses, card and phone numbers are found by their form. Then the corpus says
which words disclose them: a word near an address reveals it as far as their
pointwise mutual information reaches the information content of the address
itself. A word that always stands by one address discloses all of it; "contact"
stands by many and discloses nothing. Words above the threshold are generalised
wherever they occur.

Most addresses are rare, so the same is asked of groups of them: all addresses
of a mail domain, and all of a kind.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerpack.llm.shared import FILTER_BITS, IdFilter, join_counted, python_tasks, stored
from ownerpack.llm.texthash import Texts, chunks, merged_counts, prefix_sums, range_hash

KINDS = ("email", "ip", "card", "phone")
# Words on either side of a find that count as its surroundings.
NEAR_WORDS = 8
# Share of an address's information content at which a word discloses it.
DISCLOSURE = 0.95
# Chance that a word meets an address once more by coincidence, at least; the first meeting says nothing.
COINCIDENCE = 0.25
# Words that a task counts before it passes their counts on.
_HELD = 1_000_000

_LOCAL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(rb"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(rb"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: bytes) -> list[tuple[int, int]]:
    """Each @ with the name before it and the domain after it, in linear time."""
    found, free = [], 0
    at = text.find(b"@")
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            found.append((start, domain.end()))
            free = domain.end()
        at = text.find(b"@", free)
    return found


def _luhn(digits: bytes) -> bool:
    values = [d - 48 for d in digits[::-1]]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def find_personal(text: bytes) -> list[tuple[int, int, int]]:
    """(index in ``KINDS``, first byte, end) of all finds, by kind and place."""
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip(b"0")) < 4 and int(p) <= 255 for p in m[0].split(b"."))]
    for m in _CARD.finditer(text):
        digits = m[0].translate(None, b" -")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    if b"+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(m[0].translate(None, b"+ ().-")) <= 15]
    return found


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes (letters A to Z folded) of all words."""
    start, end = texts.words()
    return start, end, range_hash(prefix_sums(texts.data, True), start, end).view(np.int64)


def _entity(kind: int, name: bytes) -> int:
    """Hash of an address, of a mail domain (from its @ on) or, without a name, of a kind."""
    value = np.frombuffer(bytes([kind]) + name, np.uint8)
    return int(range_hash(prefix_sums(value), np.array([0]), np.array([len(value)])).view(np.int64)[0])


def _surroundings(batches):
    """One row per text, entity found and word near it: entity, word, context.

    Entities are the finds, their mail domains and their kinds. Each counts as a word near itself.
    """
    for part in chunks(batches):
        texts = Texts(part.column("text"))
        raw, at = texts.data.tobytes(), texts.bounds.tolist()
        near: dict[tuple[int, int], set[int]] = {}
        words = None
        for doc, (a, b) in enumerate(zip(at[:-1], at[1:])):
            text = raw[a:b]
            for kind, s, e in find_personal(text):
                if words is None:
                    start, end, words = _words(texts)
                    first = np.searchsorted(start, texts.bounds)
                i, j = np.searchsorted(end, a + s, "right"), np.searchsorted(start, a + e)
                around = (*words[max(first[doc], i - NEAR_WORDS):i].tolist(), *words[j:min(first[doc + 1], j + NEAR_WORDS)].tolist())
                value = text[s:e].lower()
                for name in {value, value[value.find(b"@"):] if kind == 0 else b"", b""}:
                    near.setdefault((doc, _entity(kind, name)), set()).update(around)
        rows = []
        for (_, entity), found in near.items():
            context = reduce(xor, found, 0)
            rows += [(entity, word, context) for word in (*found, entity)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["entity", "word", "context"])


def disclosing_words(texts: DataFrame, disclosure: float, coincidence: float) -> DataFrame:
    """Hashes of the words that reveal an address or a group of them: column ``word``.

    ``texts`` has a column ``text``. Repeated surroundings, as in copies,
    count as one context but as many documents. The share of a word's documents
    in which it stands by the address is smoothed: the fewer contexts they have
    in common, the closer it is to the address's share of all documents.
    """
    pairs = stored(texts.mapInArrow(_surroundings, "entity long, word long, context long")
                   .groupBy("entity", "word", "context").count()
                   .groupBy("entity", "word").agg(F.sum("count").alias("together"), F.count("*").alias("contexts"))
                   .filter("contexts > 1"), "pairs")  # after one meeting the smoothed share says nothing
    slot = F.shiftright("word", 5).bitwiseAND(FILTER_BITS - 1)
    maybe = texts.sparkSession.sparkContext.broadcast(IdFilter(pairs.select(slot)))

    def documents_with_word(batches):
        def parts():
            for part in chunks(batches):
                table = Texts(part.column("text"))
                start, _, words = _words(table)
                doc = np.searchsorted(table.bounds, start, "right")
                hit = maybe.value.test((words >> 5) & (FILTER_BITS - 1))
                yield np.unique(np.unique(np.stack((doc[hit], words[hit])), axis=1)[1], return_counts=True)

        for word, n in merged_counts(parts(), _HELD):
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])

    used = (texts.mapInArrow(documents_with_word, "word long, n long").groupBy("word").agg(F.sum("n").alias("used")))
    total = texts.count()
    entities = pairs.filter("word = entity").select("entity", F.col("together").alias("seen"))
    usual = F.col("seen") / max(total, 1)
    chance = F.pow(F.greatest(usual, F.lit(coincidence)), F.col("contexts") - 1)
    share = (1 - chance) * F.col("together") / F.col("used") + chance * usual
    information, mutual = -F.log(usual), F.log(share / usual)
    return (pairs.join(used, "word").join(entities, "entity")
            .filter((information > 0) & (mutual >= disclosure * information)).select("word").distinct())


def remove_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE,
                         coincidence: float = COINCIDENCE) -> DataFrame:
    """Find and replace personal data: doc_id, spans, clean_text.

    ``spans`` holds (kind, start, end) in code points, end exclusive, ordered by
    kind (email, ip, card, phone, then disclosing words as ``term``) and start.
    In ``clean_text`` each find is replaced by its kind in brackets, a
    disclosing word by ``[number]`` or ``[word]``.

    A null text counts as empty. Words are separated by ASCII white space. Every
    input row gives one row, whatever its id; other columns are ignored.
    """
    python_tasks(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("digest"))
    disclosing = stored(disclosing_words(texts, disclosure, coincidence), "disclosing")
    slot = F.shiftright("word", 5).bitwiseAND(FILTER_BITS - 1)
    maybe = docs.sparkSession.sparkContext.broadcast(IdFilter(disclosing.select(slot)))

    def places(batches):
        for part in chunks(batches):
            table = Texts(part.column("text"))
            start, end, words = _words(table)
            hit = np.flatnonzero(maybe.value.test((words >> 5) & (FILTER_BITS - 1)))
            doc = np.searchsorted(table.bounds, start[hit], "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[hit]), part.column("digest").take(pa.array(doc)),
                 pa.array(start[hit] - table.bounds[doc]), pa.array(end[hit] - table.bounds[doc])],
                ["word", "digest", "start", "end"])

    # A term's places follow from the text, so copies share them.
    terms = stored(join_counted(texts.mapInArrow(places, "word long, digest long, start long, end long"), disclosing, "word", "inner")
                   .groupBy("digest").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("terms")), "terms")
    maybe.destroy()

    def clean(batches):
        kinds = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for part in chunks(batches):
            table = Texts(part.column("text"))
            raw, at = table.data.tobytes(), table.bounds.tolist()
            letters = np.concatenate(([0], np.cumsum((table.data & 0xC0) != 0x80)))
            spans, cleaned = [], []
            for a, b, terms in zip(at[:-1], at[1:], part.column("terms")):
                text = raw[a:b]
                found = find_personal(text)
                base = sorted(s for _, *s in found)
                for t in terms.as_py() or []:
                    if all(t["end"] <= s or e <= t["start"] for s, e in base):
                        found.append((4, t["start"], t["end"]))
                spans.append([{"kind": (*KINDS, "term")[k], "start": int(letters[a + s] - letters[a]),
                               "end": int(letters[a + e] - letters[a])} for k, s, e in found])
                cleaned.append(_replaced(text, found).decode())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, pa.list_(kinds)), pa.array(cleaned, pa.string())],
                                             ["doc_id", "spans", "clean_text"])

    return (join_counted(texts, terms, "digest", "left", 200)
            .mapInArrow(clean, "doc_id long, spans array<struct<kind:string,start:long,end:long>>, clean_text string"))


def _replaced(text: bytes, found: list[tuple[int, int, int]]) -> bytes:
    """The text with every find replaced; of overlapping finds, the first one names the place."""
    parts, done = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in found):
        if start >= done:
            name = KINDS[kind].encode() if kind < 4 else b"number" if text[start:end].isdigit() else b"word"
            parts += [text[done:start], b"[" + name + b"]"]
        done = max(done, end)
    return b"".join([*parts, text[done:]])
