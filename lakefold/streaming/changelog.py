"""Tables written by streaming queries: the current row of each key, or a log of all rows that came.

A log keeps each micro-batch in its own folder `_batch=<id>` and overwrites that folder, so a batch replayed after a restart
replaces its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakefold.plans.snapshots import latest_rows
from lakefold.sinks.keyed import upsert
from lakefold.sources.lake import read_table, table_path

BATCH_COLUMN = "_batch"


def log_writer(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A `foreachBatch` function appending each batch's rows to the change log at `path`, idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
    return write


def table_writer(path: str, keys: Sequence[str], prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A `foreachBatch` function that keeps a table with one row per key, that of the latest batch, at `path`. A replayed
    batch changes nothing, and old rows take no space."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (prepare(batch) if prepare else batch).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        upsert(path, rows, keys, lambda both: latest_rows(both, list(keys), [BATCH_COLUMN]))
    return write


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every row of a change log with its batch id."""
    full = StructType(schema.fields + [StructField(BATCH_COLUMN, LongType(), True)])
    return spark.read.schema(full).parquet(path)


def stream_table(spark: SparkSession, lake_root: str, name: str, source: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a lake table as a stream of its files, with the schema of the table as it stands.

    `source` is a folder of Parquet files to stream instead of the lake's own `<name>.parquet`.
    """
    schema = read_table(spark, lake_root, name).schema if source is None else spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source is None and not _is_folder(spark, table_path(lake_root, name)):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(lake_root)
    return reader.parquet(source or table_path(lake_root, name))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of part files, which is streamed as such, or a single file."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def run_to_end(query_writer, checkpoint: str) -> None:
    """Start a streaming write with `trigger(availableNow=True)` and wait until all input is processed."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
