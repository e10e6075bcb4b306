"""Estimates, samples and similarity searches over the lake.

Estimates carry stated error bounds: HyperLogLog distinct counts, quantile sketches with a rank error, and
MinHash candidate search checked exactly. They answer in one pass where exact answers need a shuffle of every
distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefold.operators.sketches import similar_pairs
from lakefold.plans.features import gene_term_sets, transcript_term_links, transcript_term_sets
from lakefold.plans.reports import scoped_current_genes, scoped_gene_ids, species_scope
from lakefold.sources.lake import Lake

DISTINCT_RSD = 0.01       # relative standard deviation of the distinct-count sketch
QUANTILE_ACCURACY = 10_000  # quantile sketch rank error is at most 1/accuracy of the rows
TRACKED_LABELS = 10_000   # labels the sketch of frequent items holds; its counts are off by at most 3.5 / that share
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def scoped_transcripts(lake: Lake) -> DataFrame:
    """`(species, database_name, transcript_id)` of every transcript row on a scoped region, repeats included."""
    return (lake.transcript.select("database_name", "transcript_id", "seq_region_id")
            .join(species_scope(lake), ["database_name", "seq_region_id"])
            .select("species", "database_name", "transcript_id"))


def scoped_transcript_sets(lake: Lake) -> DataFrame:
    """`(species, database_name, transcript_id, go_terms)` for transcripts with a row on a scoped region."""
    return scoped_transcripts(lake).distinct().join(
        transcript_term_sets(lake).select("database_name", "transcript_id", "go_terms"),
        ["database_name", "transcript_id"])


def go_term_cooccurrence(spark: SparkSession, lake_root: str, min_transcripts: int = 5) -> DataFrame:
    """Pairs of GO terms found together in the sets of at least `min_transcripts` transcripts of a species.

    Pairs are generated inside each transcript's sorted set by array functions and counted with partial
    aggregation, so the most common term adds one count per pair and map task before the shuffle.
    """
    sets = scoped_transcript_sets(Lake(spark, lake_root))
    pairs = F.flatten(F.transform(
        "go_terms", lambda a, i: F.transform(F.slice("go_terms", i + 2, F.size("go_terms") - i - 1),
                                             lambda b: F.struct(a.alias("a"), b.alias("b")))))
    exploded = sets.select("species", F.explode(pairs).alias("p"))
    return (exploded.groupBy("species", F.col("p.a").alias("term_a"), F.col("p.b").alias("term_b"))
            .agg(F.count(F.lit(1)).alias("transcripts"))
            .where(F.col("transcripts") >= min_transcripts))


def approx_distinct_go_terms(spark: SparkSession, lake_root: str) -> DataFrame:
    """Estimated distinct GO terms and annotated transcripts per species (about 1% standard error).

    Repeated links and transcript rows don't change a sketch, so the joined links go into it as they are.
    """
    lake = Lake(spark, lake_root)
    links = transcript_term_links(lake).where(F.col("display_label").isNotNull())
    return (scoped_transcripts(lake).join(links, ["database_name", "transcript_id"]).groupBy("species")
            .agg(F.approx_count_distinct("display_label", DISTINCT_RSD).cast("double").alias("est_terms"),
                 F.approx_count_distinct(F.concat_ws("\u0001", "database_name", F.col("transcript_id")
                                                     .cast("string")), DISTINCT_RSD).cast("double")
                 .alias("est_transcripts")))


def approx_gene_length_quantiles(spark: SparkSession, lake_root: str) -> DataFrame:
    """Median, 90th and 99th percentile gene length per species from a quantile sketch; gene counts exact."""
    genes = scoped_current_genes(Lake(spark, lake_root)).withColumn(
        "length", F.col("seq_region_end") - F.col("seq_region_start") + 1)
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (genes.groupBy("species").agg(F.count(F.lit(1)).alias("genes"), q.alias("q"))
            .select("species", "genes", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")))


def heavy_hitter_xrefs(spark: SparkSession, lake_root: str, top: int = 20, min_share: float = 0.015) -> DataFrame:
    """The external reference labels with the most links across the lake: at most `top`, each with about `min_share` of all
    links or more.

    One pass over the links feeds a sketch of frequent items, which tasks build in bounded memory and merge. Its counts
    are off by less than 0.05 % of all links.
    """
    lake = Lake(spark, lake_root)
    labels = (lake.object_xref.select("database_name", "xref_id")
              .join(lake.xref.select("database_name", "xref_id", "display_label"), ["database_name", "xref_id"]))
    most = int(1 / min_share) + 1
    sketch = labels.agg(F.count(F.lit(1)).alias("links"),
                        F.expr(f"approx_top_k(display_label, {most}, {TRACKED_LABELS})").alias("found"))
    rank = F.row_number().over(Window.orderBy(F.desc("est_links"), F.asc("label")))
    return (sketch.select("links", F.explode("found").alias("f"))
            .select(F.col("f.item").alias("label"), F.col("f.count").alias("est_links"), "links")
            .where(F.col("est_links") >= min_share * F.col("links"))
            .select("label", "est_links", rank.cast("int").alias("rank")).where(F.col("rank") <= top))


def similar_go_profiles(spark: SparkSession, lake_root: str, threshold: float = 0.8, min_terms: int = 3) -> DataFrame:
    """Pairs of genes of one species whose GO term sets (of at least `min_terms`) have Jaccard >= `threshold`."""
    lake = Lake(spark, lake_root)
    genes = scoped_gene_ids(lake)
    sets = (genes.join(gene_term_sets(lake).select("database_name", "gene_id", "go_terms"),
                       ["database_name", "gene_id"])
            .where(F.size("go_terms") >= min_terms)
            .select("species", F.struct("database_name", "gene_id").alias("gene"), "go_terms"))
    pairs = similar_pairs(sets, ["species"], "gene", "go_terms", threshold)
    return pairs.select("species", F.col("gene_a.database_name").alias("database_a"),
                        F.col("gene_a.gene_id").alias("gene_a"), F.col("gene_b.database_name").alias("database_b"),
                        F.col("gene_b.gene_id").alias("gene_b"), "jaccard")


def sample_key(seed: int, *cols) -> F.Column:
    """A uniform number in [0, 1) decided by the seed and the given columns alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 53)) / float(1 << 53)


def gene_sample_per_species(spark: SparkSession, lake_root: str, fraction: float = SAMPLE_FRACTION,
                            seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible random sample of current genes of each species; each gene is kept independently with
    probability `fraction`, decided by the seed and its (database_name, gene_id) only."""
    genes = (scoped_current_genes(Lake(spark, lake_root))
             .groupBy("database_name", "gene_id")
             .agg(F.min(F.struct("species", "stable_id", "biotype")).alias("g")))
    return (genes.where(sample_key(seed, F.col("database_name"), F.col("gene_id")) < fraction)
            .select(F.col("g.species").alias("species"), "database_name", "gene_id",
                    F.col("g.stable_id").alias("stable_id"), F.col("g.biotype").alias("biotype")))
