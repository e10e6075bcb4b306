"""Tables with one row per key that are kept current by merging batches of changes into them.

Rows are stored in buckets by a hash of their key, one folder each. A batch rewrites the buckets that its keys fall in and
leaves the files of the others alone, so storage grows with the keys and not with the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

BUCKET_COLUMN = "_bucket"
#: Buckets of a table. Choose more for a large one, so that each holds a few hundred megabytes, and keep to the number.
BUCKETS = 32


def read_keyed(spark: SparkSession, path: str, schema: StructType, buckets: Sequence[int] | None = None) -> DataFrame:
    """The rows of a keyed table with the columns of `schema`, of some buckets only if they are given; none before the
    first batch."""
    try:
        stored = spark.read.schema(StructType([*schema.fields, StructField(BUCKET_COLUMN, IntegerType())])).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    if buckets is not None:
        stored = stored.where(F.col(BUCKET_COLUMN).isin(list(buckets)))
    return stored.select(*schema.names)


def upsert(path: str, changes: DataFrame, keys: Sequence[str], newest: Callable[[DataFrame], DataFrame],
           buckets: int = BUCKETS) -> None:
    """Merge `changes` into the table at `path`. `newest` picks one row per key from stored and changed rows together; as
    long as its choice doesn't depend on their order, applying a batch again changes nothing.

    New files are complete before any bucket is replaced, so a lost executor leaves the table as it was.
    """
    spark = changes.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    touched = [r[0] for r in changes.select(bucket.alias("b")).distinct().collect()]
    if not touched:
        return
    stored = read_keyed(spark, path, changes.schema, touched)
    merged = newest(stored.unionByName(changes)).withColumn(BUCKET_COLUMN, bucket)
    (merged.hint("rebalance", F.col(BUCKET_COLUMN)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET_COLUMN).parquet(path))
