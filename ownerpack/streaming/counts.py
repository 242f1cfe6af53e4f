"""Keep per-user content counts current while items and placements stream in.

``item`` and ``challenge_item`` rows arrive as file streams; ``app_user``,
``pool`` and ``challenge`` are static. Each stream is joined to its owned
containers (a stream-static join) and the two are unioned into one streaming
aggregation by owner. There is no watermark: a row counts whenever it
arrives, however old or new its ``createdAt``, and the state holds one row
per owner, so it is bounded by the number of users.

Progress lives in the checkpoint: offsets, state and commits are logged per
micro-batch, so a restart neither loses nor double-counts rows. The sink
appends each micro-batch's updated rows tagged with the batch id; a batch
replayed after a failure writes the same rows again with the same id, and
readers keep, per user, the row of the latest batch, so replays change
nothing.

Every so many batches, the latest row of each user goes into a snapshot, and
later batches into a new folder. Readers take the newest snapshot and what came
after it, so what they read depends on the number of users, not on how long the
stream has run. The output folder holds::

    changes/<b>/    rows of the batches from b on, up to the next snapshot
    snapshots/<b>/  the latest row of each user before batch b
    taken/          a table of the snapshots that are complete

Older folders are no longer read and may be deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ownerpack.config import ASSESSMENT, LIVE, RECENT_CUTOFF, VIDEO
from ownerpack.operators.counts import recent_in
from ownerpack.session import reliable_checkpoint

LIFETIME_COLUMNS = ("pool_items", "challenge_items", "assessment_items", "live_items",
                    "video_items")
RECENT_COLUMNS = ("pool_items", "challenge_items")
BATCHES_PER_SNAPSHOT = 100


def file_stream(spark: SparkSession, source: str, like: DataFrame,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``source``, with ``like``'s schema."""
    reader = spark.readStream.schema(like.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def owned_containers(t, materialise: bool = True):
    """Pools and challenges whose owner is a user: the static side of the joins.

    A static side is evaluated again for every micro-batch, so by default it
    is computed once and checkpointed; each batch then reads the stored rows.
    """
    users = t["app_user"].select(F.col("id").alias("ownerId"))
    pools = (t["pool"].select(F.col("id").alias("poolId"), "ownerId")
             .join(users, "ownerId", "left_semi"))
    challenges = (t["challenge"].select(F.col("id").alias("challengeId"), "ownerId",
                                        "renderType")
                  .join(users, "ownerId", "left_semi"))
    if materialise:
        pools, challenges = reliable_checkpoint(pools), reliable_checkpoint(challenges)
    return pools, challenges


def _typed(kind: str):
    return F.when(F.col("renderType") == F.lit(kind), 1).otherwise(0).cast("long")


def content_counts_stream(t, items: DataFrame, placements: DataFrame,
                          recent_only: bool = False, cutoff=RECENT_CUTOFF) -> DataFrame:
    """The streaming aggregate of content per owner (one row per user with content)."""
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    items = items.select("poolId", "createdAt")
    placements = placements.select("challengeId", "createdAt")
    if recent_only:
        items = items.where(recent_in(items, "createdAt", cutoff))
        placements = placements.where(recent_in(placements, "createdAt", cutoff))
    pools, challenges = owned_containers(t)
    from_items = items.join(pools, "poolId").select(
        "ownerId", one.alias("pool_items"), zero.alias("challenge_items"),
        zero.alias("assessment_items"), zero.alias("live_items"), zero.alias("video_items"))
    from_placements = placements.join(challenges, "challengeId").select(
        "ownerId", zero.alias("pool_items"), one.alias("challenge_items"),
        _typed(ASSESSMENT).alias("assessment_items"), _typed(LIVE).alias("live_items"),
        _typed(VIDEO).alias("video_items"))
    cols = RECENT_COLUMNS if recent_only else LIFETIME_COLUMNS
    return (from_items.unionByName(from_placements)
            .groupBy(F.col("ownerId").alias("id"))
            .agg(*[F.sum(c).alias(c) for c in cols])
            .withColumn("num_items", F.col("pool_items") + F.col("challenge_items")))


def _latest_rows(spark: SparkSession, out: str, since: int) -> DataFrame:
    """The latest row per user from the snapshot before batch ``since`` and the batches after it."""
    stored = spark.read.parquet(f"{out}/changes/{since}", *([f"{out}/snapshots/{since}"] if since else []))
    rest = [c for c in stored.columns if c != "id"]
    return stored.groupBy("id").agg(F.max_by(F.struct(*rest), "batch_id").alias("v")).select("id", "v.*")


def _newest_snapshot(spark: SparkSession, out: str) -> int:
    return spark.read.schema("before_batch long").parquet(f"{out}/taken").agg(F.max("before_batch")).first()[0]


def counts_sink(spark: SparkSession, out: str, batches_per_snapshot: int = BATCHES_PER_SNAPSHOT):
    """A ``foreachBatch`` function that keeps the output folder described above.

    A snapshot counts only once it and the batch that follows it are written.
    If the job stops before, the repeated batch writes equal rows again.
    """
    def take(before: int, mode: str) -> None:
        spark.range(before, before + 1, 1, 1).toDF("before_batch").write.mode(mode).parquet(f"{out}/taken")

    take(0, "ignore")
    since = _newest_snapshot(spark, out)

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal since
        due = batch_id - since >= batches_per_snapshot
        if due:
            _latest_rows(spark, out, since).write.mode("append").parquet(f"{out}/snapshots/{batch_id}")
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(f"{out}/changes/{batch_id if due else since}"))
        if due:
            take(batch_id, "append")
            since = batch_id
    return write


def start_counts_stream(t, items: DataFrame, placements: DataFrame, out: str,
                        checkpoint: str, recent_only: bool = False,
                        cutoff=RECENT_CUTOFF, available_now: bool = True,
                        processing_time: str | None = None,
                        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT) -> StreamingQuery:
    """Start the counts stream into ``out``, with progress in ``checkpoint``.

    ``available_now`` processes what has landed and stops; otherwise the
    query runs on a ``processing_time`` trigger until stopped.
    """
    agg = content_counts_stream(t, items, placements, recent_only, cutoff)
    writer = (agg.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(counts_sink(t["item"].sparkSession, out, batches_per_snapshot)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_counts(spark: SparkSession, out: str, recent_only: bool = False) -> DataFrame:
    """The latest counts per user from the stream's output."""
    cols = (RECENT_COLUMNS if recent_only else LIFETIME_COLUMNS) + ("num_items",)
    return _latest_rows(spark, out, _newest_snapshot(spark, out)).select("id", *cols)


def run_counts_stream(spark: SparkSession, t, item_source: str,
                      challenge_item_source: str, out: str, checkpoint: str,
                      recent_only: bool = False, cutoff=RECENT_CUTOFF,
                      max_files_per_trigger: int | None = None,
                      batches_per_snapshot: int = BATCHES_PER_SNAPSHOT) -> DataFrame:
    """Process every file that has landed, then return the current counts."""
    items = file_stream(spark, item_source, t["item"], max_files_per_trigger)
    placements = file_stream(spark, challenge_item_source, t["challenge_item"],
                             max_files_per_trigger)
    query = start_counts_stream(t, items, placements, out, checkpoint, recent_only, cutoff,
                                batches_per_snapshot=batches_per_snapshot)
    query.awaitTermination()
    return current_counts(spark, out, recent_only)
