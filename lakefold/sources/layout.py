"""Bring tables of many databases, in the databases' own layout, into the lake's tables.

A source is a function that gives a table of one database as a DataFrame, whether it comes from JDBC, a dump or elsewhere.
Where a source names columns differently, or keeps some in a table of their own, a `TableLayout` says how the lake's
columns come from it. Names of the source's tables and columns are therefore always the caller's.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefold.sources.lake import CORE_TABLES, SHARED_TABLES, table_path

Source = Callable[[str], DataFrame]


@dataclass(frozen=True)
class TableLayout:
    """How a lake table comes from a source: `table` is its name there (the lake's own, if not given) and `renamed` maps
    lake columns to source columns. `looked_up` maps further lake columns to columns of the table `lookup`, which is met
    on `lookup_key`, a source column that both tables have. Columns not named stay as they are."""

    table: str | None = None
    renamed: Mapping[str, str] = field(default_factory=dict)
    lookup: str | None = None
    lookup_key: str | None = None
    looked_up: Mapping[str, str] = field(default_factory=dict)


def lake_columns(source: Source, name: str, layout: TableLayout = TableLayout()) -> DataFrame:
    """A table of one source with the lake's columns. All its rows stay, also repeated ones and those without a match in
    the looked-up table."""
    return _tagged_lake_columns({"": source}, name, layout).drop("_database")


def _tagged_lake_columns(sources: Mapping[str, Source], name: str, layout: TableLayout) -> DataFrame:
    """`lake_columns` of several sources in one table, with the source's name as `_database`. The looked-up tables are met
    in one join for all sources, so that the joins, and what they broadcast, don't grow with the number of databases."""
    together = lambda part: reduce(DataFrame.unionByName, [
        part(source).withColumn("_database", F.lit(database)) for database, source in sources.items()])
    rows = together(lambda source: source(layout.table or name))
    given = {there: here for here, there in layout.renamed.items()}
    columns = [c for c in rows.columns if c != "_database"]
    kept = [F.col(f"_row.{c}").alias(given.get(c, c)) for c in columns]
    rows = rows.select("_database", F.struct(*columns).alias("_row"))
    if not layout.lookup:
        return rows.select("_database", *kept)
    key = layout.lookup_key
    found = F.struct(*[F.col(there).alias(here) for here, there in layout.looked_up.items()])
    # One row per key, so that a repeated row in the looked-up table adds none here.
    facts = (together(lambda source: source(layout.lookup).select(F.col(key).alias("_key"), found.alias("_facts")))
             .groupBy(F.col("_database").alias("_owner"), "_key").agg(F.min("_facts").alias("_facts")))
    same = (F.col("_database") == F.col("_owner")) & (F.col(f"_row.{key}") == F.col("_key"))
    return (rows.join(facts, same, "left")
            .select("_database", *kept, *[F.col(f"_facts.{c}").alias(c) for c in layout.looked_up]))


def ingest_sources(sources: Mapping[str, Source], lake_root: str, layout: Mapping[str, TableLayout] | None = None,
                   tables: Sequence[str] = CORE_TABLES, databases_per_job: int = 50) -> None:
    """Write `tables` of all sources, given by database name, as tables of the lake at `lake_root`.

    Every row is tagged with its database, and ingesting a database again replaces its own rows only. The vocabularies
    that all databases share are stored once, from the first source. `databases_per_job` bounds the size of a plan.
    """
    names, layout = list(sources), layout or {}
    for table in tables if names else ():
        own = layout.get(table, TableLayout())
        if table in SHARED_TABLES:
            lake_columns(sources[names[0]], table, own).write.mode("overwrite").parquet(table_path(lake_root, table))
            continue
        for i in range(0, len(names), databases_per_job):
            rows = _tagged_lake_columns({name: sources[name] for name in names[i:i + databases_per_job]}, table, own)
            (rows.withColumn("database_name", F.col("_database")).drop("_database").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("database_name").parquet(table_path(lake_root, table)))
