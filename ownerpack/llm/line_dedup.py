"""Remove boilerplate lines that spread over many sites.

The sites of every line are counted with HyperLogLog sketches, which merge by
aggregation however often a line occurs. Where an estimate is too close to the
threshold to trust, the sites are counted exactly. Only the first occurrence of
a boilerplate line stays in the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerpack.llm.shared import join_counted, stored

# Distinct sites from which a line counts as boilerplate.
MIN_SITES = 10
# Logarithm of the cells of a sketch, and how far its estimate may be off (over 5 standard errors).
SKETCH_SIZE = 11
MARGIN = 0.12


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of lines on at least ``min_sites`` sites: column ``line``. ``lines`` has line and site."""
    spread = stored(lines.groupBy("line").agg(F.count("*").alias("n"), F.hll_sketch_agg("site", SKETCH_SIZE).alias("sites"))
                    .filter(F.col("n") >= min_sites).select("line", F.hll_sketch_estimate("sites").alias("sites"))
                    .filter(F.col("sites") >= min_sites * (1 - MARGIN)), "spread")
    near = spread.filter(F.col("sites") <= min_sites * (1 + MARGIN)).select("line")
    exact = (join_counted(lines, stored(near, "near"), "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").count().filter(F.col("count") >= min_sites))
    return spread.filter(F.col("sites") > min_sites * (1 + MARGIN)).select("line").union(exact.select("line"))


def cleaned_rows(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Every row of ``docs`` as ``doc``, with its cleaned text and numbers of lines: doc, text, n_lines, n_removed."""
    rows = docs.select(F.struct("*").alias("doc")).withColumn("key", F.xxhash64("doc.doc_id", "doc.text", "doc.source"))
    line = F.trim("col", F.lit(" \t\r\v\f"))
    # Rows without an id come last, so that they keep a line only if no other row has it.
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "pos")
    lines = stored(rows.select("key", F.col("doc.doc_id").alias("doc_id"), F.xxhash64("doc.source").alias("site"),
                               F.posexplode(F.split("doc.text", "\n")))
                   .filter(line != "").select("site", place.alias("place"), F.xxhash64(line).alias("line")), "lines")
    found = stored(boilerplate_lines(lines, min_sites), "boilerplate")
    places = stored(join_counted(lines, found, "line", "inner").select("line", "place"), "places")
    first = stored(places.groupBy("line").agg(F.min("place").alias("first")), "first")
    removed = stored(join_counted(places, first, "line", "inner").filter("place <> first")
                     .groupBy("place.key").agg(F.collect_set("place.pos").alias("removed")), "removed")
    split = F.split("doc.text", "\n")
    kept = F.filter(split, lambda line, i: ~F.array_contains("removed", i))
    return join_counted(rows, removed, "key", "left", 100).select(
        "doc", F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size(split), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Texts without repeated boilerplate lines: doc_id, text, n_lines, n_removed.

    The site of a text is its ``source``; null sources count as one site. Lines
    are compared without white space at their ends; blank lines always stay. Of
    a boilerplate line, the occurrence with the smallest ``doc_id``, then the
    first in that text, stays.

    A null text stays null and has no lines. Every input row gives one row,
    whatever its id; rows that are equal in id, text and source are treated as
    one. Other columns of ``docs`` are ignored.
    """
    return cleaned_rows(docs, min_sites).select("doc.doc_id", "text", "n_lines", "n_removed")
