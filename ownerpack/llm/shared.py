"""Helpers of the corpus operators: stored tables, size-checked joins, id filters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerpack.session import shared_scratch, ship_package

# A side of a join is broadcast only when its counted rows fit in this many bytes.
BROADCAST_BYTES = 16 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    Later steps read the columns they need from there, and a lost executor
    costs a reread, not a recomputation.
    """
    path = shared_scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def python_tasks(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor."""
    ship_package(spark)


def join_counted(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str,
                 row_bytes: int = 32) -> DataFrame:
    """Join ``left`` with the stored table ``right``, broadcast only if it is small.

    The rows of ``right`` are counted first. Beyond ``BROADCAST_BYTES`` the
    join shuffles both sides, with the same result.
    """
    small = right.count() * row_bytes <= BROADCAST_BYTES
    return left.join(F.broadcast(right) if small else right, on, how)


# Bits of an id filter; its size in memory is an eighth of this in bytes, whatever it holds.
FILTER_BITS = 1 << 26


class IdFilter:
    """A bit table of fixed size that answers "may this slot be wanted?" inside tasks.

    A wanted slot always passes and some others do too, so it only spares work;
    what passes still has to be matched exactly.
    """

    def __init__(self, slots: DataFrame):
        """``slots`` has one long column of values from 0 to ``FILTER_BITS`` - 1."""
        slot = F.col(slots.columns[0]) + 1
        rows = (slots.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
        self.table = np.zeros(FILTER_BITS // 8, np.uint8)
        for bucket, bits in rows:
            self.table[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)

    def test(self, slot: np.ndarray) -> np.ndarray:
        return (self.table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0
