"""User export specs: a main SQL query plus named lookup queries, folded into sets and written per species.

A spec is a dict (or JSON file) with `data_type`, `main_sql` (SQL text, or a path ending in `.sql`) and optional
`supplementary_data` mapping a name to SQL text or to `[sql, params]`. Params are a dict for `:name` markers or a
list for `?` markers. The main query is bound to `production_name`; dict-style lookups get it as well, so a
lookup can keep to the species' database, which matters in a lake where ids are local to a database.

The first column of the main query is the merge key, and the first column of each lookup is matched to it by
position. Every other lookup column becomes a set; a lookup row holding any null is dropped whole.

An export runs each query once for all species, as a lateral subquery of their names, so no table is read again for every
species. Spark can't do so where the marker stands in a further subquery, such as `IN (SELECT ...)`, or on the right of a
left join; such a spec gives the same rows, but from one plan for each species. A join in place of the subquery avoids that.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakefold.operators.scope import production_names
from lakefold.operators.sets import attach_sets, fold_sets
from lakefold.session import scratch_path
from lakefold.sinks.datasets import PARTITION_COLUMN, read_dataset, replace_partitions
from lakefold.sources.lake import Lake
from lakefold.sources.sql import SPECIES_MARKER, register_lake_views, resolve_sql, sql_query


def load_spec(source: str | Mapping) -> dict:
    """A spec from a dict or a JSON file; `main_sql` and `data_type` are required."""
    spec = dict(source) if isinstance(source, Mapping) else json.load(open(source))
    for key in ("data_type", "main_sql"):
        if not spec.get(key):
            raise ValueError(f"export spec needs {key!r}")
    spec.setdefault("supplementary_data", None)
    return spec


def _lookup(spark: SparkSession, entry, species: str) -> DataFrame:
    if isinstance(entry, (list, tuple)):
        sql, params = entry[0], entry[1] if len(entry) > 1 else None
    else:
        sql, params = entry, None
    if params is None or isinstance(params, Mapping):
        return sql_query(spark, sql, {"production_name": species, **(params or {})})
    return sql_query(spark, sql, params)


def run_spec(spark: SparkSession, spec: Mapping, species: str) -> DataFrame:
    """The wide table of one spec for one species, from SQL over the registered views."""
    if species is None:
        raise ValueError("a production name is required")
    main = sql_query(spark, spec["main_sql"], {"production_name": species})
    key = main.columns[0]
    folded = []
    for entry in (spec.get("supplementary_data") or {}).values():
        lookup = _lookup(spark, entry, species)
        lookup_key = lookup.columns[0]
        folded.append(fold_sets(lookup, [lookup_key]).withColumnRenamed(lookup_key, key))
    wide = attach_sets(main, folded, [key]) if folded else main
    return wide.drop(PARTITION_COLUMN).withColumn(PARTITION_COLUMN, F.lit(species))


def _for_all(wanted: DataFrame, sql: str, params: Mapping | Sequence | None = None) -> DataFrame:
    """`_species` and the columns of a query for every species in `wanted`; without `_species` if it doesn't name one."""
    text = resolve_sql(sql)
    bound = isinstance(params, Mapping) and "production_name" in params
    if bound or not any(m[1] for m in SPECIES_MARKER.finditer(text)):
        return sql_query(wanted.sparkSession, text, params)
    wanted.createOrReplaceTempView("export_species")
    query = SPECIES_MARKER.sub(lambda m: "_wanted._species" if m[1] else m[0], text)
    lateral = f"SELECT _wanted._species, _rows.* FROM export_species _wanted JOIN LATERAL (\n{query}\n) _rows"
    return sql_query(wanted.sparkSession, lateral, params)


def run_spec_for_all(spark: SparkSession, spec: Mapping, species: Sequence[str]) -> DataFrame:
    """The rows of `run_spec` for all the given species, from one plan whose size doesn't depend on their number.

    Raises AnalysisException for queries that Spark can't run for several species at once.
    """
    wanted = spark.range(1).select(F.explode(F.lit(list(species))).alias("_species"))
    wide = _for_all(wanted, spec["main_sql"])
    if "_species" not in wide.columns:
        wide = wanted.crossJoin(wide)
    key = wide.columns[1]
    for entry in (spec.get("supplementary_data") or {}).values():
        sql, params = (*entry, None)[:2] if isinstance(entry, (list, tuple)) else (entry, None)
        lookup = _for_all(wanted, sql, params)
        scope = [c for c in ("_species",) if c in lookup.columns]
        own = lookup.columns[len(scope)]
        wide = attach_sets(wide, fold_sets(lookup, [*scope, own]).withColumnRenamed(own, key), [*scope, key])
    return wide.withColumn(PARTITION_COLUMN, F.col("_species")).drop("_species")


def export_spec(spark: SparkSession, spec: Mapping, species: Iterable[str], dataset_root: str,
                species_per_job: int = 50) -> str:
    """Write the spec's dataset `<dataset_root>/<data_type>` for the given species, replacing only their partitions.

    All species are written in one job. Only if the spec needs a plan for each species, they are written in jobs of
    `species_per_job`, each job one union of such plans."""
    path = f"{dataset_root.rstrip('/')}/{spec['data_type']}"
    names = sorted(set(species))
    if not names:
        return path
    try:
        rows = run_spec_for_all(spark, spec, names)
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith(("UNSUPPORTED_SUBQUERY", "UNRESOLVED_COLUMN")):
            raise
    else:
        replace_partitions(rows, path, names)
        return path
    for i in range(0, len(names), species_per_job):
        batch = names[i:i + species_per_job]
        replace_partitions(reduce(DataFrame.unionByName, [run_spec(spark, spec, s) for s in batch]), path, batch)
    return path


# An example spec over the lake: genes of a species with their region, plus synonym and attribute sets.
GENE_NAMES_SPEC = {
    "data_type": "gene_names",
    "main_sql": """
        SELECT g.gene_id, g.stable_id, g.biotype, sr.name AS region_name
        FROM gene g
        JOIN seq_region sr ON sr.database_name = g.database_name AND sr.seq_region_id = g.seq_region_id
        JOIN meta m ON m.database_name = sr.database_name AND m.species_id = sr.species_id
                   AND m.meta_key = 'species.production_name'
        WHERE m.meta_value = :production_name""",
    "supplementary_data": {
        "synonyms": """
            SELECT g.gene_id, es.synonym
            FROM gene g
            JOIN external_synonym es ON es.database_name = g.database_name AND es.xref_id = g.display_xref_id
            JOIN (SELECT DISTINCT database_name FROM meta
                  WHERE meta_key = 'species.production_name' AND meta_value = :production_name) d
              ON d.database_name = g.database_name""",
        "attributes": ["""
            SELECT ga.gene_id, ga.value AS alternative_name
            FROM gene_attrib ga JOIN attrib_type at ON at.attrib_type_id = ga.attrib_type_id
            JOIN (SELECT DISTINCT database_name FROM meta
                  WHERE meta_key = 'species.production_name' AND meta_value = :production_name) d
              ON d.database_name = ga.database_name
            WHERE at.code = :code""",
                       {"code": "name"}],
    },
}


def spec_export(spark: SparkSession, lake_root: str, spec: Mapping | str = GENE_NAMES_SPEC,
                out_root: str | None = None) -> DataFrame:
    """Run an export spec for every species of the lake and return the written dataset."""
    spec = load_spec(spec)
    lake = Lake(spark, lake_root)
    register_lake_views(lake)
    species = [r[0] for r in production_names(lake.meta).select("species").distinct().collect()]
    path = export_spec(spark, spec, species, out_root or scratch_path(spark, "spec"))
    # Folder names alone would make numbers of species names that are all digits.
    fields = [StructField(f.name, StringType()) if f.name == PARTITION_COLUMN else f
              for f in spark.read.parquet(path).schema]
    return read_dataset(spark, path, StructType(fields))
