"""Gene relationships across species: projection chains and families of linked genes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.operators.graph import chase_roots, connected_components
from lakefold.plans.indexes import gene_symbols, projection_parents
from lakefold.plans.reports import species_scope
from lakefold.sinks.staging import stage
from lakefold.sources.lake import Lake


def projection_edges(lake: Lake) -> DataFrame:
    """Child gene → its resolved projection parent, the smallest (database, gene id) when there are several."""
    resolved = projection_parents(lake).where(F.col("parent_gene_id").isNotNull())
    return (resolved.groupBy("database_name", "gene_id")
            .agg(F.min(F.struct(F.col("parent_database").alias("database_name"),
                                F.col("parent_gene_id").alias("gene_id"))).alias("parent"))
            .select(F.struct("database_name", "gene_id").alias("node"), "parent"))


def projection_chain_roots(spark: SparkSession, lake_root: str) -> DataFrame:
    """Each projected gene with the original gene at the end of its projection chain and the chain length."""
    roots = chase_roots(projection_edges(Lake(spark, lake_root)))
    return roots.select(F.col("node.database_name").alias("database_name"), F.col("node.gene_id").alias("gene_id"),
                        F.col("root.database_name").alias("root_database"),
                        F.col("root.gene_id").alias("root_gene_id"), F.col("depth").cast("int").alias("depth"),
                        "cycle")


def _gene_node(db, gid):
    return F.concat(F.lit("g\u0001"), db, F.lit("\u0001"), gid.cast("string"))


def gene_family_components(spark: SparkSession, lake_root: str) -> DataFrame:
    """Families: connected components of genes linked by a shared symbol across species or by projection.

    Genes sharing a symbol key are joined through one hub node per key (only for keys seen in two or more
    species), so a common symbol adds one edge per gene instead of one per pair of genes.
    """
    lake = Lake(spark, lake_root)
    scope = species_scope(lake).select("database_name", "seq_region_id")
    # Nodes and symbols are used several times each, so they are made once.
    nodes = stage(lake.gene.where(F.col("stable_id").isNotNull())
             .join(scope, ["database_name", "seq_region_id"])
             .groupBy("database_name", "gene_id").agg(F.min("stable_id").alias("stable_id"))
             .withColumn("node", _gene_node(F.col("database_name"), F.col("gene_id"))), "family-genes")
    node_keys = nodes.select("database_name", "gene_id")
    symbols = stage(gene_symbols(lake).select("database_name", "gene_id", "species", "symbol_key").join(
        node_keys, ["database_name", "gene_id"]), "family-symbols")
    shared = symbols.groupBy("symbol_key").agg(F.countDistinct("species").alias("_species")).where(
        F.col("_species") >= 2)
    symbol_edges = (symbols.join(shared.select("symbol_key"), "symbol_key")
                    .select(_gene_node(F.col("database_name"), F.col("gene_id")).alias("src"),
                            F.concat(F.lit("s\u0001"), F.col("symbol_key")).alias("dst")).distinct())
    parents = projection_parents(lake).where(F.col("parent_gene_id").isNotNull())
    parent_edges = (parents.join(node_keys, ["database_name", "gene_id"])
                    .join(node_keys.select(F.col("database_name").alias("parent_database"),
                                           F.col("gene_id").alias("parent_gene_id")),
                          ["parent_database", "parent_gene_id"])
                    .select(_gene_node(F.col("database_name"), F.col("gene_id")).alias("src"),
                            _gene_node(F.col("parent_database"), F.col("parent_gene_id")).alias("dst")))
    components = connected_components(symbol_edges.unionByName(parent_edges))
    members = nodes.join(components, "node")
    families = (members.groupBy("component")
                .agg(F.min("stable_id").alias("family"), F.count(F.lit(1)).alias("size"))
                .where(F.col("size") >= 2))
    return members.join(families, "component").select("database_name", "gene_id", "family", "size")
