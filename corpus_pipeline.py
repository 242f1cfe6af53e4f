"""Prepare a text corpus for training: filter, deduplicate, mix and tokenize, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder
of the input tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerpack.llm import bpe, jaccard_join, line_dedup, mixing, perplexity
from ownerpack.llm.shared import join_counted, stored


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep. The verdict depends on text and language only, not on ids."""
    judged = perplexity.judge_texts(docs).filter("not kept").select("digest", F.col("lang").alias("language")).distinct()
    same = (F.xxhash64(docs["text"]) == F.col("digest")) & docs["lang"].eqNullSafe(F.col("language"))
    return join_counted(docs, stored(judged, "rejected"), same, "left_anti")


def boilerplate_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines that spread over many sources."""
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("doc.n_chars"))
    changed = {"text": F.col("text"), "n_chars": length}
    return line_dedup.cleaned_rows(docs).select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    groups = jaccard_join.similar_texts(docs)
    return join_counted(docs, stored(groups.filter("doc_id <> component_id").select("doc_id"), "copies"), "doc_id", "left_anti")


def source_mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents chosen to match the target weights, each of them once at most."""
    chosen = mixing.mix(docs, max_epochs=1).select("doc_id")
    return join_counted(docs, stored(chosen, "chosen"), "doc_id", "left_semi")


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document that is left: doc_id, ids."""
    return bpe.encode(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("boilerplate_lines", boilerplate_lines),
    ("near_duplicates", near_duplicates),
    ("source_mixture", source_mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; each stage's result is stored for the next."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
