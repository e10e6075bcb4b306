"""A user's export specs for every genome of a manifest, each within its own database, in one plan per query.

A spec's SQL is written as if there were one database with one species of interest, named by `:production_name`. Here it
becomes a lateral subquery of the manifest: each table it names is the genome's part of the lake's table, and the marker is
the genome's species. Spark turns that into joins on database and species, so every table is scanned once however many
genomes there are.

Spark can't do so for every query: a table on the right of a left join, or a further subquery, must not depend on the
genome. Such a query still gives the same rows, but runs once for each genome. To keep it in one plan, name the whole
table there, `lake_<table>`, and join it on `database_name` too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakefold.operators.sets import attach_sets, fold_sets
from lakefold.plans.catalogue import select_genomes
from lakefold.plans.specs import load_spec
from lakefold.session import scratch_path
from lakefold.sinks.datasets import PARTITION_COLUMN, read_dataset, replace_partitions
from lakefold.sources.lake import CORE_TABLES, SHARED_TABLES, Lake
from lakefold.sources.sql import SPECIES_MARKER, resolve_sql, sql_query

GENOME = ["_database", "_species"]


def _table_part(name: str, database: str) -> str:
    scope = "" if name in SHARED_TABLES else f" WHERE database_name = {database}"
    return f"{name} AS (SELECT * FROM lake_{name}{scope})"


def for_each_genome(lake: Lake, genomes: DataFrame, sql: str, params: Mapping | Sequence | None = None) -> DataFrame:
    """`_database, _species` and the columns of a query for every genome `(database_name, species)`.

    A query without `:production_name` runs once for each database and its rows have no `_species`.
    """
    spark, text = lake.spark, resolve_sql(sql)
    named = any(m[1] for m in SPECIES_MARKER.finditer(text))
    genomes = genomes.select("database_name", *(["species"] if named else [])).distinct()
    for name in CORE_TABLES:
        lake.table(name).createOrReplaceTempView(f"lake_{name}")
    genomes.createOrReplaceTempView("export_genomes")
    used = [t for t in CORE_TABLES if re.search(rf"\b{t}\b", text, re.I)]
    keys = ["_genome.database_name AS _database", *(["_genome.species AS _species"] if named else [])]
    query = SPECIES_MARKER.sub(lambda m: "_genome.species" if m[1] else m[0], text)
    tables = "WITH " + ", ".join(_table_part(t, "_genome.database_name") for t in used) if used else ""
    lateral = f"SELECT {', '.join(keys)}, _rows.* FROM export_genomes _genome JOIN LATERAL ({tables} SELECT * FROM (\n{query}\n)) _rows"
    try:
        return sql_query(spark, lateral, params)
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith(("UNSUPPORTED_SUBQUERY", "UNRESOLVED_COLUMN")):
            raise
    return reduce(DataFrame.unionByName, [_for_one_genome(lake, used, text, params, *g) for g in genomes.collect()]
                  or [_for_one_genome(lake, used, text, params, *([""] * len(keys)))])


def _for_one_genome(lake: Lake, used: list[str], text: str, params: Mapping | Sequence | None, database: str,
                    species: str | None = None) -> DataFrame:
    # Bound by name or by position, as the query binds its own values.
    by_name = params is None or isinstance(params, Mapping)
    literal = lambda value: "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    query = text if by_name else SPECIES_MARKER.sub(lambda m: literal(species) if m[1] else m[0], text)
    tables = "WITH " + ", ".join(_table_part(t, literal(database)) for t in used) if used else ""
    values = {**(params or {}), **({"production_name": species} if species is not None else {})} if by_name else params
    rows = sql_query(lake.spark, f"{tables} SELECT * FROM (\n{query}\n)", values)
    keys = [F.lit(database).alias("_database"), *([F.lit(species).alias("_species")] if species is not None else [])]
    return rows.select(*keys, "*")


def spec_rows(lake: Lake, genomes: DataFrame, spec: Mapping) -> DataFrame:
    """The wide table of one spec for all genomes. The first column of each lookup meets that of the main query, within
    the genome; every other lookup column becomes a set. Main rows keep their repeats and nulls."""
    wide = for_each_genome(lake, genomes, spec["main_sql"], {})
    if "_species" not in wide.columns:
        wide = wide.join(genomes.select(F.col("database_name").alias("_database"), F.col("species").alias("_species"))
                         .distinct(), "_database").select(*GENOME, *wide.columns[1:])
    key = wide.columns[2]
    for entry in (spec["supplementary_data"] or {}).values():
        sql, params = (*entry, None)[:2] if isinstance(entry, (list, tuple)) else (entry, None)
        lookup = for_each_genome(lake, genomes, sql, params)
        scope = [c for c in GENOME if c in lookup.columns]
        own = lookup.columns[len(scope)]
        folded = fold_sets(lookup, [*scope, own]).withColumnRenamed(own, key)
        wide = attach_sets(wide, folded, [*scope, key])
    return wide.drop("_database", PARTITION_COLUMN).withColumnRenamed("_species", PARTITION_COLUMN)


def export_specs(lake: Lake, genomes: DataFrame, specs: Iterable[Mapping | str], out_root: str) -> dict[str, DataFrame]:
    """Write one species-partitioned dataset per spec, `<out_root>/<data_type>`, and return each as read back.

    Only the partitions of the manifest's species are replaced, also by nothing where a genome has no rows.
    """
    spark, written = lake.spark, {}
    species = [r[0] for r in genomes.select("species").distinct().collect()]
    for spec in map(load_spec, specs):
        rows = spec_rows(lake, genomes, spec)
        path = f"{out_root.rstrip('/')}/{spec['data_type']}"
        replace_partitions(rows, path, species)
        fields = [f for f in rows.schema if f.name != PARTITION_COLUMN]
        written[spec["data_type"]] = read_dataset(
            spark, path, StructType([*fields, StructField(PARTITION_COLUMN, StringType())]))
    return written


#: Two small specs: notes of genes with the kinds of their transcripts, and regions with the kinds of genes on them.
NOTE_SPECS = (
    {"data_type": "gene_note",
     "main_sql": """
        SELECT g.gene_id AS id, g.description AS label
        FROM gene g
        JOIN seq_region r ON r.seq_region_id = g.seq_region_id
        JOIN (SELECT DISTINCT species_id FROM meta
              WHERE meta_key = 'species.production_name' AND meta_value = :production_name) s
          ON s.species_id = r.species_id""",
     "supplementary_data": {"biotypes": "SELECT gene_id, biotype AS biotypes FROM transcript"}},
    {"data_type": "region_content",
     "main_sql": """
        SELECT r.seq_region_id AS id, r.name AS label
        FROM seq_region r
        JOIN (SELECT DISTINCT species_id FROM meta
              WHERE meta_key = 'species.production_name' AND meta_value = :production_name) s
          ON s.species_id = r.species_id""",
     "supplementary_data": {"biotypes": "SELECT seq_region_id, biotype AS biotypes FROM gene"}},
)


def manifest_spec_export(spark: SparkSession, lake_root: str, specs: Sequence[Mapping | str] = NOTE_SPECS,
                         manifest: DataFrame | None = None, out_root: str | None = None) -> DataFrame:
    """Run all specs for every genome of the manifest (all genomes of the lake, if not given), and return the datasets
    as one table with `data_type`, `species` and the columns of the specs, which must be alike for that."""
    genomes = (manifest if manifest is not None else select_genomes(spark, lake_root)).select(
        "database_name", "species").distinct()
    written = export_specs(Lake(spark, lake_root), genomes, specs, out_root or scratch_path(spark, "specs"))
    parts = [rows.select(F.lit(name).alias("data_type"), PARTITION_COLUMN, *rows.drop(PARTITION_COLUMN).columns)
             for name, rows in written.items()]
    return reduce(DataFrame.unionByName, parts)
