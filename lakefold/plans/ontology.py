"""Genes by ontology term, where a gene that has a term also has every broader term."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.operators.graph import ancestors
from lakefold.operators.scope import distinct_region_scope, scoped
from lakefold.operators.xrefs import TERM_DB, xrefs_in_dbs
from lakefold.plans.features import GENE_KEY, gene_term_sets
from lakefold.sinks.staging import stage
from lakefold.sources.lake import Lake, read_table

#: Terms of gene sets whose broader terms one task gathers.
TERMS_PER_TASK = 10_000


def term_ancestors(ontology: DataFrame) -> DataFrame:
    """`(term, ancestor)` for every broader term of a term, in any number of steps."""
    edges = ontology.select(F.col("accession").alias("term"), F.explode("parents").alias("parent"))
    return ancestors(edges, "term", "parent")


def annotated_genes(lake: Lake) -> DataFrame:
    """`(species, database_name, gene_id, go_terms)`: genes on regions of a species, with their own terms."""
    genes = scoped(lake.gene.select(*GENE_KEY, "seq_region_id"),
                   distinct_region_scope(lake.seq_region, lake.meta, lake.memo), lake.memo)
    return genes.select("species", *GENE_KEY).distinct().join(gene_term_sets(lake).select(*GENE_KEY, "go_terms"), GENE_KEY)


def term_ancestor_gene_counts(spark: SparkSession, lake_root: str) -> DataFrame:
    """Genes of each species under every term: `genes` with the term or a more specific one, `direct_genes` with the term.

    Many genes have the same terms. They are counted once per set of terms, and only the sets meet the ontology. Sets are
    dealt out so that a task holds the broader terms of a bounded number of terms, however many sets there are.
    """
    lake = Lake(spark, lake_root)
    profiles = stage(annotated_genes(lake).groupBy("species", "go_terms").agg(F.count(F.lit(1)).alias("n"))
                     .withColumn("profile", F.monotonically_increasing_id()), "term-profiles")
    above = lake.small(term_ancestors(read_table(spark, lake_root, "ontology_term"))
                       .groupBy("term").agg(F.collect_list("ancestor").alias("ancestors")))
    return profile_term_counts(profiles, above)


def profile_term_counts(profiles: DataFrame, above: DataFrame, terms_per_task: int = TERMS_PER_TASK) -> DataFrame:
    """Genes under each term, from sets of terms `(species, profile, n, go_terms)` and `(term, ancestors)`."""
    terms = profiles.agg(F.sum(F.size("go_terms"))).first()[0] or 0
    own = (profiles.repartition(terms // terms_per_task + 1, "profile")
           .select("species", "profile", "n", F.explode("go_terms").alias("term")))
    every = F.concat(F.array(F.struct("term", F.lit(1).alias("direct"))), F.transform(
        F.coalesce("ancestors", F.array().cast("array<string>")), lambda a: F.struct(a.alias("term"), F.lit(0).alias("direct"))))
    # All terms of a set are in one partition already, so the long list of broader terms is never shuffled.
    per_profile = (own.join(above, "term", "left").select("species", "profile", "n", F.explode(every).alias("_any"))
                   .groupBy("profile", "species", F.col("_any.term").alias("term"))
                   .agg(F.first("n").alias("n"), F.max("_any.direct").alias("direct")))
    return per_profile.groupBy("species", "term").agg(
        F.sum("n").alias("genes"), F.sum(F.col("n") * F.col("direct")).alias("direct_genes"))


def ontology_term_names(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every ontology term that labels a reference in the lake, with its name and namespace (null for unknown terms)."""
    lake = Lake(spark, lake_root)
    used = xrefs_in_dbs(lake.xref, lake.external_db, [TERM_DB]).select(F.col("display_label").alias("term")).distinct()
    names = read_table(spark, lake_root, "ontology_term").select(F.col("accession").alias("term"), "name", "namespace")
    return used.join(names, "term", "left")
