"""Genome manifests: JSON lines naming the genomes an export covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("genome_uuid", T.StringType(), True),
    T.StructField("species", T.StringType(), True),
    T.StructField("database_name", T.StringType(), True),
])


def read_manifest(spark: SparkSession, path: str, rejected_path: str | None = None) -> DataFrame:
    """Read JSON lines with a declared schema; keep genome_uuid, species and database_name as strings.

    Extra fields are ignored and a missing field reads as null. A line that is not a JSON object (broken JSON,
    or a bare value or array) is kept out of the result; when `rejected_path` is given such lines are written
    there as text. Blank lines are skipped.
    """
    lines = spark.read.text(path).where(F.trim(F.col("value")) != "")
    # Spark's JSON functions stop after the first value. Inside an array and inside an object, anything behind it shows.
    alone = ((F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1)
             & (F.size(F.json_object_keys(F.concat(F.lit('{"line":'), "value", F.lit("}")))) == 1))
    is_object = F.json_object_keys("value").isNotNull() & F.coalesce(alone, F.lit(False))
    if rejected_path:
        lines.where(~is_object).write.mode("overwrite").text(rejected_path)
    return (lines.where(is_object).select(F.from_json(F.col("value"), MANIFEST_SCHEMA).alias("m"))
            .select("m.*"))


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Write a manifest DataFrame as JSON lines."""
    manifest.select(F.to_json(F.struct(*manifest.columns)).alias("value")).write.mode("overwrite").text(path)
