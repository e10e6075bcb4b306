"""Gapless numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A group is dealt to this many blocks at least, and to more as the table grows, so that the average block of even a
#: single group has BLOCK_ROWS rows at most. Each block is numbered on its own, so no task holds a whole large group.
BLOCKS = 64
BLOCK_ROWS = 1_000_000


def number_within(df: DataFrame, keys: Sequence[str], row_id: str, name: str) -> DataFrame:
    """Add column `name`: 0, 1, 2, ... within each value of `keys`, in an order set by a hash of `row_id`.

    `df` is read three times, so it should be a stored table. `keys` must be few values without nulls (shards, lengths), as
    the block sizes of all are summed up in one task. Rows that repeat get numbers of their own.
    """
    blocks = max(BLOCKS, -(-df.count() // BLOCK_ROWS))
    blocked = df.withColumn("_block", F.pmod(F.xxhash64(row_id), F.lit(blocks)).cast("int"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocked.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    own = F.row_number().over(Window.partitionBy(*keys, "_block").orderBy(row_id)) - 1
    return (blocked.withColumn("_own", own).join(starts, [*keys, "_block"])
            .withColumn(name, F.col("_start") + F.col("_own")).drop("_block", "_start", "_own"))


def crc32(value: Column) -> Column:
    """Unsigned CRC-32 of a string's UTF-8 bytes."""
    return F.crc32(value.cast("binary"))
