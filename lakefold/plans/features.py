"""Per-feature lookups: the sets that the wide exports attach, each also usable as a table of its own.

Every builder takes a `Lake` and returns a lazy DataFrame keyed by `(database_name, <feature id>)`. The public
jobs at the bottom take a lake folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.functions.ids import versioned_id
from lakefold.operators.scope import region_scope
from lakefold.operators.sets import fold_by_kind, fold_sets, attach_sets, sorted_set
from lakefold.operators.xrefs import TERM_DB, TERM_LOOKALIKE_DBS, term_links
from lakefold.sources.lake import Lake

# Attribute codes exported as sets, with the column each becomes (codes match exactly).
GENE_ATTRIBUTE_SETS = {
    "GeneGC": "GC_content",
    "havana_cv": "havana_cv",
    "proj_parent_g": "proj_parent_gene",
    "name": "alternative_name",
}
TRANSCRIPT_ATTRIBUTE_SETS = {
    "miRNA": "miRNA_coordinates",
    "Frameshift": "frameshift",
    "ncRNA": "ncRNA",
    "MANE_Select": "MANE_select",
    "MANE_Plus_Clinical": "MANE_plus_clinical",
}

GENE_KEY = ["database_name", "gene_id"]
TRANSCRIPT_KEY = ["database_name", "transcript_id"]


# ---- long-format facts: (database_name, id, kind, value) ----

def attribute_facts(attrib: DataFrame, attrib_type: DataFrame, id_col: str, codes: dict) -> DataFrame:
    """Attribute rows of the given codes as `(database_name, id_col, kind=code, value)`; one pass over the table.

    The attribute-type side is joined as given (a `Lake` hands it out already proved small and marked for
    broadcast)."""
    types = attrib_type.where(F.col("code").isin(list(codes))).select("attrib_type_id", F.col("code").alias("kind"))
    return (attrib.select("database_name", id_col, "attrib_type_id", "value")
            .join(types, "attrib_type_id")
            .select("database_name", id_col, "kind", "value"))


def transcript_id_facts(lake: Lake) -> DataFrame:
    """Versioned transcript and translation ids per gene as long facts (kinds 'transcript', 'translation')."""
    tx = lake.transcript.where(F.col("gene_id").isNotNull())
    tx_ids = tx.select("database_name", "gene_id", F.lit("transcript").alias("kind"),
                       versioned_id("stable_id", "version").alias("value"))
    tl = lake.translation.select("database_name", "transcript_id",
                                 versioned_id("stable_id", "version").alias("value")).where(F.col("value").isNotNull())
    tl_ids = (tx.select("database_name", "transcript_id", "gene_id")
              .join(tl, TRANSCRIPT_KEY)
              .select("database_name", "gene_id", F.lit("translation").alias("kind"), "value"))
    return tx_ids.unionByName(tl_ids)


def synonym_facts(lake: Lake) -> DataFrame:
    """Synonyms of each gene row's display xref as long facts (kind 'synonym')."""
    genes = (lake.gene.where(F.col("display_xref_id").isNotNull())
             .select("database_name", "gene_id", F.col("display_xref_id").alias("xref_id")))
    syn = lake.external_synonym.select("database_name", "xref_id", F.col("synonym").alias("value"))
    return genes.join(syn, ["database_name", "xref_id"]).select("database_name", "gene_id",
                                                               F.lit("synonym").alias("kind"), "value")


def transcript_term_links(lake: Lake) -> DataFrame:
    """`(database_name, transcript_id, display_label)` per link row of type 'Transcript' to a GO xref."""
    return (term_links(lake.object_xref, lake.xref, lake.external_db, "Transcript", (TERM_DB,))
            .select("database_name", F.col("feature_id").alias("transcript_id"), "display_label"))


def gene_term_facts(lake: Lake, links: DataFrame | None = None) -> DataFrame:
    """GO labels of each gene's transcripts as long facts (kind 'go'), with the contributing transcript id."""
    links = links if links is not None else transcript_term_links(lake)
    tx = lake.transcript.where(F.col("gene_id").isNotNull()).select("database_name", "transcript_id", "gene_id")
    return (tx.join(links, TRANSCRIPT_KEY)
            .select("database_name", "gene_id", "transcript_id", F.lit("go").alias("kind"),
                    F.col("display_label").alias("value")))


# ---- folded lookups ----

def gene_transcript_id_sets(lake: Lake) -> DataFrame:
    return fold_by_kind(transcript_id_facts(lake), GENE_KEY,
                        {"transcript": "transcript_stable_ids", "translation": "translation_stable_ids"})


def transcript_term_sets(lake: Lake, links: DataFrame | None = None) -> DataFrame:
    links = links if links is not None else transcript_term_links(lake)
    return (links.groupBy(*TRANSCRIPT_KEY)
            .agg(sorted_set(F.col("display_label")).alias("go_terms"), F.count(F.lit(1)).alias("n_links")))


def gene_term_sets(lake: Lake, links: DataFrame | None = None) -> DataFrame:
    facts = gene_term_facts(lake, links)
    return (facts.groupBy(*GENE_KEY)
            .agg(sorted_set(F.col("value")).alias("go_terms"),
                 F.countDistinct("transcript_id").alias("n_transcripts_with_terms")))


def gene_attribute_set_table(lake: Lake) -> DataFrame:
    facts = attribute_facts(lake.gene_attrib, lake.attrib_type, "gene_id", GENE_ATTRIBUTE_SETS)
    return fold_by_kind(facts, GENE_KEY, GENE_ATTRIBUTE_SETS)


def transcript_attribute_set_table(lake: Lake) -> DataFrame:
    facts = attribute_facts(lake.transcript_attrib, lake.attrib_type, "transcript_id", TRANSCRIPT_ATTRIBUTE_SETS)
    return fold_by_kind(facts, TRANSCRIPT_KEY, TRANSCRIPT_ATTRIBUTE_SETS)


def gene_synonym_sets(lake: Lake) -> DataFrame:
    return fold_by_kind(synonym_facts(lake), GENE_KEY, {"synonym": "synonym"})


# ---- public jobs ----

def region_species_scope(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every sequence region with the production name of its species (repeated name rows repeat the region)."""
    lake = Lake(spark, lake_root)
    return region_scope(lake.seq_region, lake.meta, lake.memo)


def gene_transcript_ids(spark: SparkSession, lake_root: str) -> DataFrame:
    """Versioned transcript and translation ids rolled up to each gene id found on transcripts."""
    return gene_transcript_id_sets(Lake(spark, lake_root))


def gene_go_terms(spark: SparkSession, lake_root: str) -> DataFrame:
    """GO labels per gene over all of its transcripts, with the number of transcripts that contribute one."""
    return gene_term_sets(Lake(spark, lake_root))


def transcript_go_terms(spark: SparkSession, lake_root: str) -> DataFrame:
    """GO labels per transcript id linked with type 'Transcript', with the number of matching link rows."""
    return transcript_term_sets(Lake(spark, lake_root))


def feature_term_sets(spark: SparkSession, lake_root: str) -> DataFrame:
    """GO and look-alike term labels per feature of every type, for features with at least one GO term."""
    lake = Lake(spark, lake_root)
    links = term_links(lake.object_xref, lake.xref, lake.external_db, None, (TERM_DB, *TERM_LOOKALIKE_DBS))
    keys = ["database_name", "feature_type", "feature_id"]
    sets = (links.groupBy(*keys)
            .agg(sorted_set(F.when(F.col("db_name") == TERM_DB, F.col("display_label"))).alias("go_terms"),
                 sorted_set(F.when(F.col("db_name") != TERM_DB, F.col("display_label"))).alias("look_alike_terms")))
    return sets.where(F.size("go_terms") > 0)


def gene_attribute_sets(spark: SparkSession, lake_root: str) -> DataFrame:
    """The four exported gene attributes as sets per gene, from one pass over the attribute table."""
    return gene_attribute_set_table(Lake(spark, lake_root))


def transcript_attribute_sets(spark: SparkSession, lake_root: str) -> DataFrame:
    """The five exported transcript attributes as sets per transcript, from one pass over the attribute table."""
    return transcript_attribute_set_table(Lake(spark, lake_root))


def gene_synonyms(spark: SparkSession, lake_root: str) -> DataFrame:
    """Synonyms of each gene's display xref, over all rows of the gene."""
    return gene_synonym_sets(Lake(spark, lake_root))


def versioned_stable_ids(spark: SparkSession, lake_root: str) -> DataFrame:
    """Versioned stable id of every distinct gene, transcript and translation id/version pair."""
    lake = Lake(spark, lake_root)
    parts = [
        lake.gene.select("database_name", F.lit("Gene").alias("feature_type"),
                         F.col("gene_id").alias("feature_id"), "stable_id", "version"),
        lake.transcript.select("database_name", F.lit("Transcript").alias("feature_type"),
                               F.col("transcript_id").alias("feature_id"), "stable_id", "version"),
        lake.translation.select("database_name", F.lit("Translation").alias("feature_type"),
                                F.col("translation_id").alias("feature_id"), "stable_id", "version"),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()
    return rows.withColumn("versioned_id", versioned_id("stable_id", "version"))


def lookup_fold_attach(spark: SparkSession, lake_root: str) -> DataFrame:
    """Generic fold-and-attach over genes: each gene row gets the description and biotype sets of its transcripts.

    Transcript rows with any null among the key, description and biotype are discarded whole before folding.
    """
    lake = Lake(spark, lake_root)
    main = lake.gene.select("database_name", "gene_id", "stable_id")
    lookup = lake.transcript.select("database_name", "gene_id", F.col("description").alias("tx_descriptions"),
                                    F.col("biotype").alias("tx_biotypes"))
    return attach_sets(main, fold_sets(lookup, GENE_KEY), GENE_KEY)
