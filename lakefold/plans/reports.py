"""Per-species reports: counts, length and GC statistics, term usage, density and reference coverage.

A feature's species is the production name of its region's species; a species id with two distinct names counts
under both, and repeated name rows count once. Reports on genes use the current gene table (newest row per gene)
unless they say otherwise. All counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefold.operators.scope import distinct_region_scope, production_names
from lakefold.plans.checks import gc_values
from lakefold.plans.features import gene_term_facts, transcript_term_links
from lakefold.plans.snapshots import current_genes
from lakefold.sources.lake import Lake

PROTEIN_CODING = "protein_coding"
MANE_SELECT_CODE = "MANE_Select"
BIN_SIZE = 1_000_000


def species_scope(lake: Lake) -> DataFrame:
    """`(database_name, seq_region_id, region_name, species)`, one row per region and distinct name."""
    return lake.small(distinct_region_scope(lake.seq_region, lake.meta, lake.memo)
                      .select("database_name", "seq_region_id", "region_name", "species"))


def scoped_current_genes(lake: Lake) -> DataFrame:
    """Current gene rows on a scoped region, with `species` and `region_name`."""
    return current_genes(lake.gene).join(species_scope(lake), ["database_name", "seq_region_id"])


def scoped_gene_ids(lake: Lake) -> DataFrame:
    """Distinct `(species, database_name, gene_id)` of gene rows (any row) on a scoped region."""
    return (lake.gene.select("database_name", "gene_id", "seq_region_id")
            .join(species_scope(lake), ["database_name", "seq_region_id"])
            .select("species", "database_name", "gene_id").distinct())


def species_summary(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per species and database: genes, coding genes, transcripts, translations and genes with GO terms."""
    lake = Lake(spark, lake_root)
    scope = species_scope(lake)
    base = production_names(lake.meta).select("species", "database_name").distinct()
    genes = (lake.gene.select("database_name", "gene_id", "seq_region_id", "biotype")
             .join(scope, ["database_name", "seq_region_id"]))
    gene_counts = (genes.groupBy("species", "database_name")
                   .agg(F.countDistinct("gene_id").alias("genes"),
                        F.countDistinct(F.when(F.col("biotype") == PROTEIN_CODING, F.col("gene_id")))
                        .alias("coding_genes")))
    tx = (lake.transcript.select("database_name", "transcript_id", "seq_region_id")
          .join(scope, ["database_name", "seq_region_id"]).select("species", "database_name", "transcript_id")
          .distinct())
    tx_counts = tx.groupBy("species", "database_name").agg(F.count(F.lit(1)).alias("transcripts"))
    tl_counts = (lake.translation.select("database_name", "transcript_id", "translation_id")
                 .join(tx, ["database_name", "transcript_id"])
                 .groupBy("species", "database_name").agg(F.countDistinct("translation_id").alias("translations")))
    with_go = gene_term_facts(lake).select("database_name", "gene_id").distinct()
    go_counts = (genes.select("species", "database_name", "gene_id").distinct()
                 .join(with_go, ["database_name", "gene_id"])
                 .groupBy("species", "database_name").agg(F.count(F.lit(1)).alias("genes_with_go")))
    out = base
    for part in (gene_counts, tx_counts, tl_counts, go_counts):
        out = out.join(part, ["species", "database_name"], "left")
    counts = ["genes", "coding_genes", "transcripts", "translations", "genes_with_go"]
    return out.select("species", "database_name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def biotype_counts(spark: SparkSession, lake_root: str) -> DataFrame:
    """Genes (biotype of their newest row) and transcripts per species and biotype."""
    lake = Lake(spark, lake_root)
    genes = (scoped_current_genes(lake).groupBy("species", "biotype")
             .agg(F.countDistinct("database_name", "gene_id").alias("features"))
             .withColumn("feature_type", F.lit("gene")))
    tx = (lake.transcript.select("database_name", "transcript_id", "seq_region_id", "biotype")
          .join(species_scope(lake), ["database_name", "seq_region_id"])
          .groupBy("species", "biotype").agg(F.countDistinct("database_name", "transcript_id").alias("features"))
          .withColumn("feature_type", F.lit("transcript")))
    return genes.unionByName(tx).select("species", "feature_type", "biotype", "features")


def _lengths(lake: Lake) -> DataFrame:
    return scoped_current_genes(lake).withColumn(
        "length", F.col("seq_region_end") - F.col("seq_region_start") + 1)


def gene_length_stats(spark: SparkSession, lake_root: str) -> DataFrame:
    """Exact gene length statistics per species and biotype; the median is the lower middle length."""
    genes = _lengths(Lake(spark, lake_root))
    return (genes.groupBy("species", "biotype")
            .agg(F.count(F.lit(1)).alias("genes"), F.min("length").alias("min_length"),
                 F.max("length").alias("max_length"), F.avg("length").alias("mean_length"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY length)").cast("bigint")
                 .alias("median_length")))


def transcripts_per_gene(spark: SparkSession, lake_root: str) -> DataFrame:
    """How many genes of each species have exactly n distinct transcripts (n = 0 included)."""
    lake = Lake(spark, lake_root)
    genes = scoped_gene_ids(lake)
    counts = (lake.transcript.where(F.col("gene_id").isNotNull())
              .groupBy("database_name", "gene_id").agg(F.countDistinct("transcript_id").alias("n")))
    return (genes.join(counts, ["database_name", "gene_id"], "left")
            .select("species", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
            .groupBy("species", "n").agg(F.count(F.lit(1)).alias("genes")))


def go_term_gene_counts(spark: SparkSession, lake_root: str) -> DataFrame:
    """Genes and transcripts carrying each GO term, per species.

    Counting distinct genes per term aggregates partially before the shuffle, so the very common term costs one
    row per gene and map task rather than one per link.
    """
    lake = Lake(spark, lake_root)
    facts = gene_term_facts(lake).join(scoped_gene_ids(lake), ["database_name", "gene_id"])
    return (facts.groupBy("species", F.col("value").alias("term"))
            .agg(F.countDistinct("database_name", "gene_id").alias("genes"),
                 F.countDistinct("database_name", "transcript_id").alias("transcripts")))


def top_go_terms_per_species(spark: SparkSession, lake_root: str, top: int = 10) -> DataFrame:
    """The `top` GO terms covering the most genes in each species, ties broken by term.

    A rank filter over a window lets Spark keep only the first `top` rows per species in each task before the
    shuffle, so no task receives every term of a species."""
    counts = go_term_gene_counts(spark, lake_root)
    rank = F.row_number().over(Window.partitionBy("species").orderBy(F.desc("genes"), F.asc("term")))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("species", F.col("rank").cast("int").alias("rank"), "term", "genes"))


def mane_coverage(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per species: coding genes, those with a MANE Select transcript, and those whose canonical is one."""
    lake = Lake(spark, lake_root)
    coding = (scoped_current_genes(lake).where(F.col("biotype") == PROTEIN_CODING)
              .select("species", "database_name", "gene_id", "canonical_transcript_id"))
    code = lake.attrib_type.where(F.col("code") == MANE_SELECT_CODE).select("attrib_type_id")
    mane_tx = (lake.transcript_attrib.join(code, "attrib_type_id").select("database_name", "transcript_id")
               .distinct())
    owned = (lake.transcript.select("database_name", "transcript_id", "gene_id")
             .join(mane_tx, ["database_name", "transcript_id"]).distinct())
    mane_genes = owned.select("database_name", "gene_id", F.lit(True).alias("has_mane")).distinct()
    canonical = owned.select("database_name", "gene_id", F.col("transcript_id").alias("canonical_transcript_id"),
                             F.lit(True).alias("canonical_mane"))
    flags = (coding.join(mane_genes, ["database_name", "gene_id"], "left")
             .join(canonical, ["database_name", "gene_id", "canonical_transcript_id"], "left"))
    per_species = (flags.groupBy("species")
                   .agg(F.count(F.lit(1)).alias("coding_genes"),
                        F.count(F.when(F.col("has_mane"), 1)).alias("with_mane"),
                        F.count(F.when(F.col("canonical_mane"), 1)).alias("canonical_is_mane")))
    species = production_names(lake.meta).select("species").distinct()
    out = species.join(per_species, "species", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "species", F.coalesce("coding_genes", zero).alias("coding_genes"),
        F.coalesce("with_mane", zero).alias("with_mane"),
        F.coalesce("canonical_is_mane", zero).alias("canonical_is_mane"),
        F.when(F.coalesce("coding_genes", zero) > 0, F.col("with_mane") / F.col("coding_genes"))
        .otherwise(F.lit(0.0)).alias("share"))


def gc_content_by_biotype(spark: SparkSession, lake_root: str) -> DataFrame:
    """Mean, min and max gene GC content per species and biotype, from the valid attribute values."""
    lake = Lake(spark, lake_root)
    valid = (gc_values(lake).where(F.col("gc").isNotNull()).select("database_name", "gene_id", "gc").distinct()
             .groupBy("database_name", "gene_id").agg(F.avg("gc").alias("gc")))
    genes = scoped_current_genes(lake).select("species", "biotype", "database_name", "gene_id")
    return (genes.join(valid, ["database_name", "gene_id"])
            .groupBy("species", "biotype")
            .agg(F.count(F.lit(1)).alias("genes"), F.avg("gc").alias("mean_gc"), F.min("gc").alias("min_gc"),
                 F.max("gc").alias("max_gc")))


def region_gene_density(spark: SparkSession, lake_root: str, bin_size: int = BIN_SIZE) -> DataFrame:
    """Genes and coding genes overlapping each one-megabase bin of each scoped region."""
    lake = Lake(spark, lake_root)
    genes = scoped_current_genes(lake).where(F.col("seq_region_start") <= F.col("seq_region_end"))
    first = F.greatest(F.floor((F.col("seq_region_start") - 1) / bin_size), F.lit(0)).cast("bigint")
    last = F.floor((F.col("seq_region_end") - 1) / bin_size).cast("bigint")
    binned = (genes.where(last >= 0)
              .select("species", "database_name", "region_name", "gene_id", "biotype",
                      F.explode(F.sequence(first, last)).alias("bin")))
    return (binned.groupBy("species", "database_name", "region_name", "bin")
            .agg(F.countDistinct("gene_id").alias("genes"),
                 F.countDistinct(F.when(F.col("biotype") == PROTEIN_CODING, F.col("gene_id")))
                 .alias("coding_genes")))


def gene_feature_map(lake: Lake) -> DataFrame:
    """`(database_name, feature_type, feature_id, gene_id)`: each gene, transcript and translation with its gene."""
    tx = lake.transcript.where(F.col("gene_id").isNotNull()).select("database_name", "transcript_id", "gene_id")
    return (lake.gene.select("database_name", F.lit("Gene").alias("feature_type"),
                             F.col("gene_id").alias("feature_id"), "gene_id")
            .unionByName(tx.select("database_name", F.lit("Transcript").alias("feature_type"),
                                   F.col("transcript_id").alias("feature_id"), "gene_id"))
            .unionByName(lake.translation.select("database_name", "transcript_id", "translation_id")
                         .join(tx, ["database_name", "transcript_id"])
                         .select("database_name", F.lit("Translation").alias("feature_type"),
                                 F.col("translation_id").alias("feature_id"), "gene_id"))
            .distinct())


def xref_db_coverage(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per species and external database: genes referenced through any of their features, and their share."""
    lake = Lake(spark, lake_root)
    genes = scoped_gene_ids(lake)
    totals = genes.groupBy("species").agg(F.count(F.lit(1)).alias("_all"))
    links = (lake.object_xref.select("database_name", "feature_type", "feature_id", "xref_id")
             .join(gene_feature_map(lake), ["database_name", "feature_type", "feature_id"])
             .join(lake.xref.select("database_name", "xref_id", "external_db_id"), ["database_name", "xref_id"])
             .join(lake.external_db.select("external_db_id", "db_name"), "external_db_id", "left")
             .select("database_name", "gene_id", "db_name").distinct())
    covered = (links.join(genes, ["database_name", "gene_id"])
               .groupBy("species", "db_name").agg(F.count(F.lit(1)).alias("genes")))
    return (covered.join(totals, "species")
            .select("species", "db_name", "genes", (F.col("genes") / F.col("_all")).alias("share")))
