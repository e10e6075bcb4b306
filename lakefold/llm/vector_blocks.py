"""Compare a set of query vectors with all vectors of a table, a group of queries and a block of rows at a time."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most rows of a block and most queries of a group, about. A task holds one of each.
BLOCK_ROWS, GROUP_QUERIES = 1 << 17, 1 << 14
#: Rows and queries whose scores are computed at once.
TILE = 4096, 1024


def whole_numbers(vector: Column) -> Column:
    """Each component times 256, rounded down, so that inner products are exact. Null where the vector or any component
    is null or not finite."""
    component = lambda x: x.cast("double")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(component(x)) | (F.abs(component(x)) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(component(x) * 256)))


def matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Columns of vectors as matrices of the same width; shorter vectors are filled up with zeros."""
    lists = [c.combine_chunks() for c in columns]
    lengths = [c.value_lengths().to_numpy(zero_copy_only=False) for c in lists]
    width = int(max(n.max(initial=0) for n in lengths))
    out = [np.zeros((len(n), width)) for n in lengths]
    for table, n, c in zip(out, lengths, lists):
        table[np.arange(width) < n[:, None]] = c.flatten().to_numpy(zero_copy_only=False)
    return out


def exact_type(queries: np.ndarray, rows: np.ndarray) -> type:
    """The smaller type of floats in which inner products of these whole numbers are exact."""
    most = np.linalg.norm(queries, axis=1).max(initial=0) * np.linalg.norm(rows, axis=1).max(initial=0)
    return np.float32 if most < 1 << 23 else np.float64


def first_of_each(key: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of the `most` entries of each key with the highest scores, equal scores by smaller id, in that order."""
    order = np.lexsort((ids, -score, key))
    begins = np.searchsorted(key[order], key[order])
    return order[np.arange(len(order)) - begins < most]


def with_all_rows(queries: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table],
                  schema: str) -> DataFrame:
    """`compare(some queries, some rows)` for all combinations of a group of queries and a block of rows. Both tables
    need an `id`. Groups and blocks have a bounded size, so it is their number that grows with the tables."""
    spark = rows.sparkSession
    blocks = max(-(-rows.count() // BLOCK_ROWS), spark.sparkContext.defaultParallelism)
    groups = max(-(-queries.count() // GROUP_QUERIES), 1)
    part = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("_group", part(groups, 1)).withColumn("_block", every(blocks))
    held = rows.withColumn("_block", part(blocks, 2)).withColumn("_group", every(groups))
    keys = ["_block", "_group"]
    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(compare, schema)
