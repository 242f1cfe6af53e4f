"""Report broken image links as revisions stream in.

Each revision is searched on arrival; links are counted per file name within
the revision using array functions, so the stream needs no state. The names
are checked against the static image store with a stream-static anti-join,
and the rows go to a Parquet file sink, whose commit log makes the output
exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ownerpack.config import ASSET_URL_PREFIX
from ownerpack.functions.links import links_in
from ownerpack.streaming.counts import file_stream


def revision_link_counts(revisions: DataFrame, prefix: str = ASSET_URL_PREFIX) -> DataFrame:
    """Per revision and linked file name, the number of links to it in the revision.

    Links are searched in the title, the document and the explanation.
    """
    text = F.concat_ws(" ", "title", "itemDoc", "explanationDoc")
    names = F.transform(links_in(text, prefix),
                        lambda u: F.substring(u, len(prefix) + 1, 1 << 30))
    counted = F.transform(
        F.array_distinct(F.col("_names")),
        lambda n: F.struct(n.alias("file_name"),
                           F.size(F.filter(F.col("_names"), lambda m: m == n))
                           .cast("long").alias("n_links")))
    return (revisions.select(F.col("id").alias("revision_id"), names.alias("_names"))
            .select("revision_id", F.explode(counted).alias("l"))
            .select("revision_id", "l.file_name", "l.n_links"))


def broken_links(revisions: DataFrame, assets: DataFrame,
                 prefix: str = ASSET_URL_PREFIX) -> DataFrame:
    """Links whose file name is not in the store (exact, case-sensitive)."""
    names = assets.select("file_name")
    return revision_link_counts(revisions, prefix).join(names, "file_name", "left_anti") \
        .select("revision_id", "file_name", "n_links")


def start_broken_links_stream(revisions: DataFrame, assets: DataFrame, out: str,
                              checkpoint: str, prefix: str = ASSET_URL_PREFIX,
                              available_now: bool = True,
                              processing_time: str | None = None) -> StreamingQuery:
    writer = (broken_links(revisions, assets, prefix).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .option("path", out))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_broken_links_stream(spark: SparkSession, t, revision_source: str, out: str,
                            checkpoint: str, prefix: str = ASSET_URL_PREFIX,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every revision file that has landed and return all broken links so far."""
    revisions = file_stream(spark, revision_source, t["item_revision"],
                            max_files_per_trigger)
    query = start_broken_links_stream(revisions, t["assets"], out, checkpoint, prefix)
    query.awaitTermination()
    return spark.read.parquet(out)


def _broken_links_sql() -> str:
    from ownerpack.functions.links import link_pattern
    pattern = link_pattern(ASSET_URL_PREFIX).replace("'", "''")
    return f"""
SELECT revision_id, file_name, COUNT(*)::BIGINT AS n_links
FROM (SELECT id AS revision_id,
             substr(unnest(regexp_extract_all(concat_ws(' ', title, itemDoc, explanationDoc),
                                              '{pattern}')), {len(ASSET_URL_PREFIX) + 1})
                 AS file_name
      FROM item_revision)
WHERE file_name NOT IN (SELECT file_name FROM assets)
GROUP BY revision_id, file_name
"""


# Checking SQL (DuckDB): the batch answer the stream converges to.
BROKEN_LINKS_SQL = _broken_links_sql()
