"""The corpus operators applied to the tables of a data folder, one function each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerpack.llm import (
    bpe,
    jaccard_join,
    line_dedup,
    mixing,
    periodic_runs,
    perplexity,
    personal_data,
    repeated_text,
    token_alignment,
    url_trust,
    vector_dedup,
    web_archive,
)
from ownerpack.session import shared_scratch


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its shingle count and group of near copies."""
    return jaccard_join.similar_texts(table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What passages repeated anywhere in the corpus take away from every document."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeated_text.remove_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, perplexity and verdict of the quality rules for every document."""
    return perplexity.judge_quality(table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return bpe.decode(bpe.encode(table(spark, root, "documents"))).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that spread over many sources."""
    return line_dedup.remove_boilerplate(table(spark, root, "documents"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its near copies counted and grouped."""
    return vector_dedup.similar_vectors(table(spark, root, "embeddings"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from archives that store equal payloads once."""
    path = shared_scratch(spark, "archives")
    web_archive.write_archives(table(spark, root, "pages"), path)
    return web_archive.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents chosen for a mixture with target weights, epoch by epoch."""
    return mixing.mix(table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """How much personal data every document holds, and where."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_data.remove_personal_data(table(spark, root, "documents")).select(
        "doc_id", *map(count, personal_data.KINDS),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_trust.judge_urls(table(spark, root, "pages"))


def run_summary(docs: DataFrame) -> DataFrame:
    """The runs of every document: how many, the one with most periods, and digests of all and of the collapsed text."""
    most = F.reduce("runs", F.struct(*[F.lit(None).cast("long").alias(c) for c in ("start", "length", "period")]), lambda best, run: F.when(
        best["start"].isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    return periodic_runs.collapse_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), ""), 256)
        .alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how usual their matches are."""
    return token_alignment.score_links(token_alignment.align(table(spark, root, "documents")).withColumn(
        "groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups"))
