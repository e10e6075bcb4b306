"""Read relational annotation databases with parallel, partitioned JDBC reads, and copy them into the lake.

Each table of each database is read in `num_partitions` ranges of its integer id, so one large table is pulled by many
tasks at once. What is written, and how tables of another layout become those of the lake, is up to `sources.layout`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakefold.sources.lake import CORE_TABLES
from lakefold.sources.layout import TableLayout, ingest_sources

# The integer column each table is split on for parallel reads; tables without one are read in one task.
ID_COLUMNS = {
    "meta": "meta_id", "seq_region": "seq_region_id", "gene": "gene_id", "transcript": "transcript_id",
    "translation": "translation_id", "xref": "xref_id", "external_synonym": "xref_id",
    "object_xref": "object_xref_id", "gene_attrib": "gene_id", "transcript_attrib": "transcript_id",
    "external_db": "external_db_id", "attrib_type": "attrib_type_id",
}


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
                    id_column: str | None = None, num_partitions: int = 8) -> DataFrame:
    """Read one table, split into `num_partitions` id ranges when an id column is given.

    The bounds come from a `min`/`max` query run by the database; rows outside them are still read by the first
    and last ranges, so bounds only shape the split, never filter rows.
    """
    props = dict(properties)
    if not id_column or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(url, f"(SELECT min({id_column}) AS lo, max({id_column}) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=id_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions, properties=props)


def ingest_databases(spark: SparkSession, url_template: str, databases: Sequence[str], lake_root: str,
                     properties: Mapping[str, str], tables: Sequence[str] = CORE_TABLES, num_partitions: int = 8,
                     layout: Mapping[str, TableLayout] | None = None, databases_per_job: int = 50) -> None:
    """Copy `tables` of every database into the lake at `lake_root`, with the columns that `layout` maps.

    `url_template` holds `{database}`, e.g. `jdbc:mysql://host:3306/{database}`; credentials travel only in
    `properties`.
    """
    def reader(database: str):
        url = url_template.format(database=database)
        return lambda table: read_jdbc_table(spark, url, table, properties, ID_COLUMNS.get(table), num_partitions)

    ingest_sources({name: reader(name) for name in databases}, lake_root, layout, tables, databases_per_job)
