"""Species scope: which species a sequence region, and so every feature on it, belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefold.operators.joins import broadcast_if_small

# The meta key that names a species for export; look-alike keys (aliases, pending names) never count.
PRODUCTION_NAME_KEY = "species.production_name"


def production_names(meta: DataFrame) -> DataFrame:
    """`(database_name, species_id, species)` for every production-name row, repeats kept."""
    return (meta.where(F.col("meta_key") == PRODUCTION_NAME_KEY)
            .select("database_name", "species_id", F.col("meta_value").alias("species")))


def region_scope(seq_region: DataFrame, meta: DataFrame, memo: dict | None = None) -> DataFrame:
    """`(database_name, seq_region_id, region_name, species_id, species)`: each region with its species' name.

    A region whose species has no production name is absent; a repeated name row repeats the region, so features
    joined to this table repeat too, exactly as an export over the source database would.
    """
    names = broadcast_if_small(production_names(meta), memo=memo)
    regions = seq_region.select("database_name", "seq_region_id", F.col("name").alias("region_name"), "species_id")
    return (regions.join(names, ["database_name", "species_id"])
            .select("database_name", "seq_region_id", "region_name", "species_id", "species"))


def distinct_region_scope(seq_region: DataFrame, meta: DataFrame, memo: dict | None = None) -> DataFrame:
    """Like `region_scope`, with one row per region and distinct production name (for counting, not export)."""
    names = broadcast_if_small(production_names(meta).distinct(), memo=memo)
    regions = seq_region.select("database_name", "seq_region_id", F.col("name").alias("region_name"),
                                "species_id").distinct()
    return (regions.join(names, ["database_name", "species_id"])
            .select("database_name", "seq_region_id", "region_name", "species_id", "species"))


def scoped(features: DataFrame, scope: DataFrame, memo: dict | None = None) -> DataFrame:
    """Inner-join features to a scope table by `(database_name, seq_region_id)`, broadcasting it when small."""
    return features.join(broadcast_if_small(scope, memo=memo), ["database_name", "seq_region_id"])
