"""Fingerprints that documents keep when a part of their text changes.

Terms that are neither too common nor too rare in the corpus form the lexicon.
It is cut into many small random subsets. A fingerprint holds, for each subset,
the hash of the sorted distinct terms that the text has of it. An edit changes
only the hashes of the subsets that its terms belong to, so the share of equal
hashes tells how alike two texts are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownerpack.llm.shared import join_counted, stored

# Share of all documents that holds a term of the lexicon: inverse document frequencies of 1 to 3.7 (base 10).
MOST_COMMON = 0.1
LEAST_COMMON = 0.0002
# Subsets of each size; each holds one term in so many. Long texts are compared by the small ones.
SUBSETS = 64
SIZES = (256, 2048)
# From this many filled subsets of the first size, a text counts as long.
CROWDED = 58
_HASH_BITS = 40


def terms(text: Column) -> Column:
    """The distinct terms of a text that belong to any subset, as sorted integers: subset, then hash.

    Terms are words between white space; their case does not matter.
    """
    hashes = F.transform(F.split(F.lower(text), r"[ \t-\r]+"), lambda word: F.xxhash64(word))

    def members(i: int, size: int) -> Column:
        def subset(h: Column) -> Column:
            return F.shiftright(h, 12 * i).bitwiseAND(size - 1)
        return F.transform(F.filter(hashes, lambda h: subset(h) < SUBSETS), lambda h: F.shiftleft(
            subset(h) + i * SUBSETS, _HASH_BITS).bitwiseOR(F.shiftrightunsigned(h, 64 - _HASH_BITS)))

    found = [members(i, size) for i, size in enumerate(SIZES)]
    return F.coalesce(F.array_sort(F.array_distinct(F.concat(*found))), F.array().cast("array<long>"))


def lexicon(texts: DataFrame, column: str = "terms", most: float = MOST_COMMON, least: float = LEAST_COMMON) -> DataFrame:
    """Terms that occur in a share of the texts between ``least`` and ``most``: column ``term``.

    ``texts`` has one row per document with its :func:`terms`. No text has more
    terms than words, so the lexicon has at most (words per text / ``least``) terms.
    """
    n = texts.count()
    return stored(texts.select(F.explode(column).alias("term")).groupBy("term").count()
                  .filter(F.col("count").between(least * n, most * n)).select("term"), "lexicon")


def fingerprints(texts: DataFrame, columns: Sequence[str], words: DataFrame) -> DataFrame:
    """Fingerprints of several texts per row: ``row`` and, for each column, its fingerprint under the same name.

    ``texts`` is a stored table with a unique ``row``; each of ``columns`` is a
    struct of the text's ``terms`` and its ``digest``. ``words`` is the lexicon.
    A text without terms of the lexicon has its digest as the fingerprint.
    """
    subset = lambda term: F.shiftright(term, _HASH_BITS)
    found = texts.select("row", F.posexplode(F.array(*[F.col(c)["terms"] for c in columns])).alias("place", "terms"))
    found = join_counted(found.select("row", "place", F.explode("terms").alias("term")), words, "term", "inner")
    lists = found.groupBy("row").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("place") == i, F.col("term")))).alias(f"terms{i}") for i in range(len(columns))])

    def written(i: int, name: str) -> Column:
        of_text = F.col(f"terms{i}")
        parts = F.transform(F.array_distinct(F.transform(of_text, subset)), lambda s: F.concat(
            F.lpad(F.hex(s), 2, "0"), F.right(F.hex(F.xxhash64(F.filter(of_text, lambda t: subset(t) == s))), F.lit(4))))
        return F.when(F.size(of_text) > 0, F.lower(F.array_join(parts, "."))).otherwise(
            F.concat(F.lit("text:"), F.lower(F.hex(F.col(name)["digest"])))).alias(name)

    return (texts.select("row", *[F.struct(F.col(c)["digest"].alias("digest")).alias(c) for c in columns])
            .join(lists, "row", "left").select("row", *[written(i, c) for i, c in enumerate(columns)]))


def likeness(a: Column, b: Column) -> Column:
    """How alike the texts of two fingerprints are, from 0 to 1: the share of equal hashes.

    Subsets of which neither text has a term do not count. Null if a fingerprint is null.
    """
    def parts(fingerprint: Column, size: int) -> Column:
        low, high = (f"{(size + i) * SUBSETS:02x}" for i in (0, 1))
        return F.filter(F.split(fingerprint, r"\."), lambda p: (p >= low) & (p < high))

    def subsets(found: Column) -> Column:
        return F.transform(found, lambda p: F.substring(p, 1, 2))

    filled, share = [], []
    for size in range(len(SIZES)):
        x, y = parts(a, size), parts(b, size)
        filled.append(F.size(F.array_union(subsets(x), subsets(y))))
        share.append(F.size(F.array_intersect(x, y)) / F.greatest(filled[-1], F.lit(1)))
    return F.when(a == b, 1.0).when((filled[0] < CROWDED) | (filled[1] == 0), share[0]).when(b.isNotNull(), share[1])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text: doc_id, fingerprint.

    A null text counts as empty; all empty texts share one fingerprint, as do
    all equal texts. Every input row gives one row, whatever its id; other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = stored(docs.select("doc_id", F.struct(terms(text).alias("terms"), F.xxhash64(text).alias("digest")).alias("fingerprint"))
                   .withColumn("row", F.monotonically_increasing_id()), "terms")
    made = fingerprints(found, ["fingerprint"], lexicon(found, "fingerprint.terms"))
    return found.select("row", "doc_id").join(made, "row").drop("row")
