"""Genomic-range queries: overlapping genes, transcript loci and gene clusters along regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.operators.intervals import overlap_pairs, sweep_groups
from lakefold.operators.sets import sorted_set
from lakefold.plans.snapshots import current_genes
from lakefold.sources.lake import Lake

CLUSTER_GAP = 10_000


def overlapping_genes(spark: SparkSession, lake_root: str) -> DataFrame:
    """Pairs of current genes whose spans overlap on the same region and strand, with the shared length."""
    genes = current_genes(Lake(spark, lake_root).gene)
    pairs = overlap_pairs(genes, ["database_name", "seq_region_id", "seq_region_strand"], "gene_id",
                          "seq_region_start", "seq_region_end")
    return pairs.select("database_name", "seq_region_id", F.col("gene_id_a").alias("gene_a"),
                        F.col("gene_id_b").alias("gene_b"), "overlap")


def gene_loci_merge(spark: SparkSession, lake_root: str) -> DataFrame:
    """Loci: transcripts merged per region and strand when their ranges overlap directly or through a chain."""
    tx = Lake(spark, lake_root).transcript.select(
        "database_name", "transcript_id", "gene_id", "seq_region_id", "seq_region_strand", "seq_region_start",
        "seq_region_end").distinct()
    group = ["database_name", "seq_region_id", "seq_region_strand"]
    runs = sweep_groups(tx, group, "seq_region_start", "seq_region_end", 0,
                        ["seq_region_end", "transcript_id"])
    return (runs.groupBy(*group, "_run")
            .agg(F.min("seq_region_start").alias("locus_start"), F.max("seq_region_end").alias("locus_end"),
                 F.countDistinct("transcript_id").alias("transcripts"),
                 sorted_set(F.col("gene_id")).alias("gene_ids"))
            .select("database_name", "seq_region_id", F.col("seq_region_strand").alias("strand"), "locus_start",
                    "locus_end", "transcripts", "gene_ids"))


def gene_clusters_by_gap(spark: SparkSession, lake_root: str, max_gap: int = CLUSTER_GAP) -> DataFrame:
    """Clusters of two or more current genes along a region (either strand) separated by at most `max_gap`."""
    genes = current_genes(Lake(spark, lake_root).gene)
    group = ["database_name", "seq_region_id"]
    runs = sweep_groups(genes, group, "seq_region_start", "seq_region_end", max_gap, ["seq_region_end", "gene_id"])
    return (runs.groupBy(*group, "_run")
            .agg(F.min("seq_region_start").alias("cluster_start"), F.max("seq_region_end").alias("cluster_end"),
                 F.count(F.lit(1)).alias("genes"), sorted_set(F.col("biotype")).alias("biotypes"))
            .where(F.col("genes") >= 2)
            .select("database_name", "seq_region_id", "cluster_start", "cluster_end", "genes", "biotypes"))
