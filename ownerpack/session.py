"""Session helpers: the shared checkpoint folder and a session for the CLI."""

from __future__ import annotations

import functools
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder Spark checkpoints into, shared by every executor.

    It comes from the session (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``). Only a local-mode session with none set gets a fresh
    temporary folder, since all of its tasks run on this machine; a cluster
    session without the setting is an error, because a folder local to one
    machine would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ownerpack-checkpoint-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can read and write (HDFS, S3, a shared mount)")
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The rows are persisted (memory, spilling to disk) while the checkpoint is
    written, so the plan runs once rather than once to count and again to
    write; afterwards the result reads from the checkpoint files only.
    """
    from pyspark import StorageLevel
    checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def removes_shuffles(job):
    """Decorate a job (session first) of many steps: what each step shuffles leaves the disk when the step ends.

    Otherwise Spark removes it only once the driver happens to collect its garbage,
    and a job can hold the shuffled rows of all its steps until then.
    """
    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        before = spark.conf.get(_REMOVE_SHUFFLES, None)
        spark.conf.set(_REMOVE_SHUFFLES, "true")
        try:
            return job(spark, *args, **kwargs)
        finally:
            if before is None:
                spark.conf.unset(_REMOVE_SHUFFLES)
            else:
                spark.conf.set(_REMOVE_SHUFFLES, before)
    return run


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` over all cores, however small the rows are.

    For rows that stand for much more work or data than their own size, such as the
    names of archives to read. Without a number of partitions, Spark would join
    small ones, and one task might do all the work.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return df.repartition(n, F.xxhash64(*keys))  # by the keys themselves, Spark would keep the few partitions of a join on them


def shared_scratch(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers on every executor.

    Functions that run Python inside tasks (the bundle writer, the image
    reader) refer to this package; the package is zipped once per
    application and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="ownerpack-py-"), "ownerpack.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def build_session(app_name: str = "ownerpack", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    AQE re-plans joins from runtime sizes (broadcasting a side only once its
    measured size is under the threshold) and splits skewed join partitions;
    the session time zone is UTC so timestamps compare as stored; checkpoint
    files this session writes are removed once nothing refers to them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
