"""The image store: uploaded files addressed by name.

Two forms are supported. A table ``assets(file_name, content)`` is read like
any snapshot table. A flat folder of files is read with Spark's ``binaryFile``
source, which silently skips files whose name starts with ``_`` or ``.`` and
files of zero length; those are read separately by name inside tasks, so the
store is read whole. For the export, a folder store can also be resolved by
name: only the referenced files are opened, in parallel, without listing the
folder at all.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerpack.session import ship_package
from ownerpack.storage import filesystem as _filesystem

ASSET_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def asset_scan(assets: DataFrame) -> DataFrame:
    """Every stored file with its bytes and size; nothing is skipped."""
    return assets.select("file_name", "content",
                         F.length("content").cast("long").alias("n_bytes"))




# Image bytes that a task holds before it passes them on.
_BATCH_BYTES = 32 << 20


def _read_named(folder: str):
    """A mapInArrow function: read ``folder/<file_name>``.

    Only a file that does not exist is left out. One that exists but cannot be
    read stops the job, so that no image silently drops out of a bundle.
    """
    def run(batches):
        fs, base = _filesystem(folder)

        def batch_of(files):
            return pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in files], pa.string()), pa.array([c for _, c in files], pa.binary())], names=["file_name", "content"])

        held, size = [], 0
        for batch in batches:
            for name in batch.column("file_name").to_pylist():
                try:
                    with fs.open_input_stream(f"{base.rstrip('/')}/{name}") as f:
                        held.append((name, f.read()))
                except FileNotFoundError:
                    continue
                size += len(held[-1][1])
                if size >= _BATCH_BYTES:
                    yield batch_of(held)
                    held, size = [], 0
        yield batch_of(held)
    return run


def read_named_files(names: DataFrame, folder: str) -> DataFrame:
    """Read the files of a flat folder named by ``names.file_name``.

    Each distinct name is opened once, in the task that holds it; a name
    that does not exist gives no row, so a left-anti join against the result
    finds the missing ones. Names of linked images contain no path separator.
    """
    ship_package(names.sparkSession)
    distinct = names.select("file_name").distinct()
    return distinct.mapInArrow(_read_named(folder), ASSET_SCHEMA)


SIZE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("size", T.LongType(), True),
])


def _sizes_of_named(folder: str):
    """A mapInArrow function: the size of ``folder/<file_name>`` from metadata."""
    def run(batches):
        import pyarrow.fs as pafs
        fs, base = _filesystem(folder)
        for batch in batches:
            names = batch.column("file_name").to_pylist()
            infos = fs.get_file_info([f"{base.rstrip('/')}/{n}" for n in names])
            sizes = [int(i.size) if i.type == pafs.FileType.File else None for i in infos]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(sizes, pa.int64())],
                names=["file_name", "size"])
    return run


def named_file_sizes(names: DataFrame, folder: str) -> DataFrame:
    """Sizes of the files named by ``names.file_name``, read from file metadata.

    No content is read; names that are not files give no row.
    """
    ship_package(names.sparkSession)
    distinct = names.select("file_name").distinct()
    return (distinct.mapInArrow(_sizes_of_named(folder), SIZE_SCHEMA)
            .where(F.col("size").isNotNull()))


def _skipped_names(folder: str) -> list[str]:
    """Names in ``folder`` that ``binaryFile`` leaves out: hidden or empty files."""
    import pyarrow.fs as pafs
    fs, base = _filesystem(folder)
    names = []
    for info in fs.get_file_info(pafs.FileSelector(base, recursive=False)):
        if info.type != pafs.FileType.File:
            continue
        if info.base_name.startswith(("_", ".")) or info.size == 0:
            names.append(info.base_name)
    return names


def image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a flat image folder as ``(file_name, content)``, hidden and empty files included.

    The bulk is read by ``binaryFile``; the few names it skips are listed
    and read by name inside tasks.
    """
    regular = (spark.read.format("binaryFile").load(folder)
               .select(F.element_at(F.split("path", "/"), -1).alias("file_name"),
                       "content"))
    skipped = _skipped_names(folder)
    if not skipped:
        return regular
    names = spark.createDataFrame([(n,) for n in skipped], "file_name string")
    return regular.unionByName(read_named_files(names, folder))


# Checking SQL (DuckDB).

ASSET_SCAN_SQL = """
SELECT file_name, content, octet_length(content)::BIGINT AS n_bytes FROM assets
"""
