"""Dense 1..N positions over a total order, without a single-partition window.

``row_number()`` over a window with no partition moves every row into one task.
Instead the rows are range-partitioned by a global sort, materialised once so
that partition layout and row order are fixed, and each row's position is its
partition's offset plus its index inside the partition. Only one row per
partition reaches the offsets computation, a table whose size is bounded by
the number of partitions, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ownerpack.session import reliable_checkpoint


def with_positions(df: DataFrame, order: Sequence[Column],
                   name: str = "position") -> DataFrame:
    """Add ``name`` = 1..N following ``order``; ties keep the order's tie-break."""
    ordered = (df.orderBy(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id()))
    ordered = reliable_checkpoint(ordered)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                         F.min("_row").alias("_first"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset",
                               F.coalesce(F.sum("_n").over(running), F.lit(0)))
    # One row per partition: small by construction, so it is broadcast.
    return (ordered.join(F.broadcast(offsets.select("_part", "_offset", "_first")),
                         "_part")
            .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first")
                               + F.lit(1)).cast("long"))
            .select(name, *df.columns))
