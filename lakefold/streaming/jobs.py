"""Streaming versions of lookups, upserts and counts.

Each job reads one lake table as a stream (the other tables are static), keeps its running aggregate in Spark's
checkpointed state store, and merges the keys changed by each micro-batch into a table with one row per key. A restart
from the checkpoint resumes after the last committed batch, and a replayed batch replaces its own rows, so no input row is
counted twice. The result after the stream ends does not depend on how the input was
cut into batches or in what order the files arrived.

Aggregates that need distinct counts keep state per (group, member) and count members when the table is read,
since streaming aggregation offers no distinct counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.operators.scope import production_names
from lakefold.operators.xrefs import TERM_DB, xrefs_in_dbs
from lakefold.plans.exports import DATA_TYPES, export_counts, shared_transcript_terms, species_rows
from lakefold.plans.features import GENE_ATTRIBUTE_SETS
from lakefold.plans.snapshots import merge_current_genes
from lakefold.session import scratch_path
from lakefold.sinks.datasets import replace_partitions
from lakefold.sinks.keyed import read_keyed
from lakefold.sources.lake import Lake
from lakefold.streaming.changelog import log_writer, read_log, run_to_end, stream_table, table_writer


def _paths(spark: SparkSession, out_root: str | None, name: str) -> tuple[str, str, str]:
    root = (out_root or scratch_path(spark, name)).rstrip("/")
    return root, f"{root}/table", f"{root}/checkpoint"


def _sort_sets(columns):
    return lambda batch: batch.select(*[F.array_sort(c).alias(c) if c in columns else c for c in batch.columns])


def transcript_go_sets_stream(spark: SparkSession, lake_root: str, out_root: str | None = None,
                              source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-transcript GO sets and link counts, maintained while `object_xref` arrives as a stream."""
    lake = Lake(spark, lake_root)
    _, table, checkpoint = _paths(spark, out_root, "stream-go")
    links = (stream_table(spark, lake_root, "object_xref", source, max_files_per_trigger)
             .where(F.col("feature_type") == "Transcript")
             .select("database_name", F.col("feature_id").alias("transcript_id"), "xref_id"))
    terms = xrefs_in_dbs(lake.xref, lake.external_db, (TERM_DB,)).select(
        "database_name", "xref_id", "display_label")
    sets = (links.join(terms, ["database_name", "xref_id"])
            .groupBy("database_name", "transcript_id")
            .agg(F.collect_set("display_label").alias("go_terms"), F.count(F.lit(1)).alias("n_links")))
    run_to_end(sets.writeStream.outputMode("update").foreachBatch(
        table_writer(table, ["database_name", "transcript_id"], _sort_sets(["go_terms"]))), checkpoint)
    return read_keyed(spark, table, sets.schema)


def gene_attribute_sets_stream(spark: SparkSession, lake_root: str, out_root: str | None = None,
                               source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The four exported gene attribute sets, maintained while `gene_attrib` arrives as a stream."""
    lake = Lake(spark, lake_root)
    _, table, checkpoint = _paths(spark, out_root, "stream-attrib")
    types = lake.attrib_type.where(F.col("code").isin(list(GENE_ATTRIBUTE_SETS))).select("attrib_type_id", "code")
    rows = (stream_table(spark, lake_root, "gene_attrib", source, max_files_per_trigger)
            .join(types, "attrib_type_id"))
    outs = list(GENE_ATTRIBUTE_SETS.values())
    sets = rows.groupBy("database_name", "gene_id").agg(
        *[F.collect_set(F.when(F.col("code") == code, F.col("value"))).alias(out)
          for code, out in GENE_ATTRIBUTE_SETS.items()])
    run_to_end(sets.writeStream.outputMode("update").foreachBatch(
        table_writer(table, ["database_name", "gene_id"], _sort_sets(outs))), checkpoint)
    return read_keyed(spark, table, sets.schema)


def gene_upsert_stream(spark: SparkSession, lake_root: str, out_root: str | None = None,
                       source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply gene rows arriving as a change stream to the current gene table (newest modified row wins).

    Each batch is merged into the stored table. The merge rule is associative and idempotent, so the table is the same
    whatever the batches and their order, and replaying one changes nothing.
    """
    _, table, checkpoint = _paths(spark, out_root, "stream-upsert")
    genes = stream_table(spark, lake_root, "gene", source, max_files_per_trigger)
    run_to_end(genes.writeStream.foreachBatch(lambda batch, _: merge_current_genes(table, batch)), checkpoint)
    return read_keyed(spark, table, genes.schema)


def daily_gene_changes_stream(spark: SparkSession, lake_root: str, out_root: str | None = None,
                              source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Gene modifications per day, database and biotype; late rows update their day, never dropped."""
    _, table, checkpoint = _paths(spark, out_root, "stream-daily")
    keys = ["day", "database_name", "biotype", "gene_id"]
    per_gene = (stream_table(spark, lake_root, "gene", source, max_files_per_trigger)
                .select(F.to_date("modified_date").alias("day"), "database_name", "biotype", "gene_id")
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("changes")))
    run_to_end(per_gene.writeStream.outputMode("update").foreachBatch(table_writer(table, keys)), checkpoint)
    current = read_keyed(spark, table, per_gene.schema)
    return (current.groupBy("day", "database_name", "biotype")
            .agg(F.sum("changes").alias("changes"), F.count(F.lit(1)).alias("genes")))


def link_counts_stream(spark: SparkSession, lake_root: str, out_root: str | None = None,
                       source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running link counts per database, feature type and external database of the linked xref."""
    lake = Lake(spark, lake_root)
    _, table, checkpoint = _paths(spark, out_root, "stream-links")
    dbs = lake.external_db.select("external_db_id", "db_name")
    xrefs = (lake.xref.select("database_name", "xref_id", "external_db_id")
             .join(dbs, "external_db_id", "left").drop("external_db_id"))
    keys = ["database_name", "feature_type", "db_name", "xref_id"]
    per_xref = (stream_table(spark, lake_root, "object_xref", source, max_files_per_trigger)
                .select("database_name", "feature_type", "xref_id")
                .join(xrefs, ["database_name", "xref_id"], "left")
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("links")))
    run_to_end(per_xref.writeStream.outputMode("update").foreachBatch(table_writer(table, keys)), checkpoint)
    current = read_keyed(spark, table, per_xref.schema)
    return (current.groupBy("database_name", "feature_type", "db_name")
            .agg(F.sum("links").alias("links"), F.count(F.lit(1)).alias("xrefs")))


def species_export_stream(spark: SparkSession, lake_root: str, out_root: str | None = None,
                          source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export each species' three partitions when its production name arrives in the streamed `meta` rows.

    Every batch appends its meta rows to a log; species named in the batch are exported again from all meta rows
    seen so far, so a repeated name row arriving later rewrites that species with the doubled rows, as the batch
    export would. Returns the row count of every (data type, species) partition.
    """
    lake = Lake(spark, lake_root)
    root, log, checkpoint = _paths(spark, out_root, "stream-export")
    meta = stream_table(spark, lake_root, "meta", source, max_files_per_trigger)
    schema = meta.schema

    def export_batch(batch: DataFrame, batch_id: int) -> None:
        log_writer(log)(batch, batch_id)
        touched = sorted(r[0] for r in production_names(batch).select("species").distinct().collect())
        if not touched:
            return
        seen = lake.with_tables(meta=read_log(spark, log, schema).where(F.col("_batch") <= batch_id).drop("_batch"))
        databases = [r[0] for r in production_names(seen.meta).where(F.col("species").isin(touched))
                     .select("database_name").distinct().collect()]
        terms = shared_transcript_terms(seen.restricted(databases))
        for data_type in DATA_TYPES:
            replace_partitions(species_rows(seen, data_type, touched, terms), f"{root}/{data_type}", touched)

    run_to_end(meta.writeStream.foreachBatch(export_batch), checkpoint)
    species = production_names(read_log(spark, log, schema)).select("species").distinct()
    return export_counts(spark, root, species)


def streaming_transcript_go_sets(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per-transcript GO sets maintained from the link table read as a stream."""
    return transcript_go_sets_stream(spark, lake_root)


def streaming_gene_attribute_sets(spark: SparkSession, lake_root: str) -> DataFrame:
    """Gene attribute sets maintained from the attribute table read as a stream."""
    return gene_attribute_sets_stream(spark, lake_root)


def streaming_gene_upsert(spark: SparkSession, lake_root: str) -> DataFrame:
    """The current gene table maintained from the gene table read as a change stream."""
    return gene_upsert_stream(spark, lake_root)


def streaming_daily_gene_changes(spark: SparkSession, lake_root: str) -> DataFrame:
    """Daily gene modification counts from the gene table read as a stream."""
    return daily_gene_changes_stream(spark, lake_root)


def streaming_link_counts(spark: SparkSession, lake_root: str) -> DataFrame:
    """Link counts per database, feature type and external database from the link table read as a stream."""
    return link_counts_stream(spark, lake_root)


def streaming_species_export(spark: SparkSession, lake_root: str) -> DataFrame:
    """Species exports triggered by production names arriving in the species facts stream."""
    return species_export_stream(spark, lake_root)
