"""Comparisons between published releases of the exports: what changed, what became of retired genes, and how sizes moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lakefold.operators.intervals import best_overlaps
from lakefold.sources.lake import read_table

#: Columns that identify a row of the gene archive and aren't compared. gene_id is numbered anew in every release.
ROW_COLUMNS = ("gene_id", "species", "release")


def unversioned(stable_id: Column) -> Column:
    """A stable id without the version behind its last dot."""
    return F.regexp_replace(stable_id, r"\.[0-9]+\z", "")


def last_two_releases(archive: DataFrame) -> tuple[int | None, int | None]:
    """The second greatest release (None if there is only one) and the greatest."""
    found = [r[0] for r in archive.select("release").distinct().orderBy(F.desc("release")).limit(2).collect()]
    return (*reversed(found),) if len(found) == 2 else (None, *(found or [None]))


def _sides(archive: DataFrame, old: int | None, new: int | None) -> DataFrame:
    """Rows of both releases with their `gene` and whether they are of the new one."""
    return (archive.where(F.col("stable_id").isNotNull() & F.col("release").isin([r for r in (old, new) if r is not None]))
            .withColumn("gene", unversioned(F.col("stable_id"))).withColumn("_new", F.col("release") == F.lit(new)))


def diff_exports(archive: DataFrame, old: int | None, new: int | None) -> DataFrame:
    """`species, gene, change, changed_columns` for genes that differ between two releases, from one aggregation.

    A gene may have several rows in a release, so each column is compared by its set of values, null being one. Lists are
    compared by their members other than null.
    """
    compared = [f for f in archive.schema if f.name not in ROW_COLUMNS]

    def values(field, side: Column) -> Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, ArrayType):
            value = F.array_sort(F.array_distinct(F.array_compact(value)))
        return F.array_sort(F.collect_set(F.when(side, F.struct(value.alias("value")))))

    sets = [f(field).alias(f"{tag}{i}") for i, field in enumerate(compared)
            for tag, f in (("old", lambda x: values(x, ~F.col("_new"))), ("new", lambda x: values(x, F.col("_new"))))]
    genes = _sides(archive, old, new).groupBy("species", "gene").agg(
        F.bool_or("_new").alias("_in_new"), F.bool_or(~F.col("_new")).alias("_in_old"), *sets)
    differing = F.array_compact(F.array(*[F.when(F.col(f"old{i}") != F.col(f"new{i}"), F.lit(field.name))
                                          for i, field in enumerate(compared)]))
    change = (F.when(~F.col("_in_old"), "added").when(~F.col("_in_new"), "removed")
              .when(F.size(differing) > 0, "changed"))
    none = F.array().cast("array<string>")
    return (genes.select("species", "gene", change.alias("change"),
                         F.when(change == "changed", F.array_sort(differing)).otherwise(none).alias("changed_columns"))
            .where("change IS NOT NULL"))


def successors(archive: DataFrame, old: int | None, new: int | None) -> DataFrame:
    """`species, gene, successor, overlap` for each gene of the old release that the new one lacks: the gene that now
    shares the most bases with it on the same region and strand, the smallest by name on a tie, else nulls."""
    rows = _sides(archive, old, new).select("species", "gene", "region_name", "strand", "start", "end", "_new")
    key, place = ["species", "gene"], ["species", "region_name", "strand"]
    retired = rows.groupBy(*key).agg(F.bool_or("_new").alias("_kept")).where("NOT _kept").select(*key)
    gone = rows.where("NOT _new").join(retired, key)
    now = rows.where("_new").withColumnRenamed("gene", "successor")
    return retired.join(best_overlaps(gone, now, place, key, "successor", "start", "end"), key, "left")


def gene_export_diff(spark: SparkSession, lake_root: str) -> DataFrame:
    """Genes added, removed and changed in the newest release of the gene export."""
    archive = read_table(spark, lake_root, "gene_release")
    return diff_exports(archive, *last_two_releases(archive))


def retired_gene_successors(spark: SparkSession, lake_root: str) -> DataFrame:
    """What took the place of genes that the newest release no longer has."""
    archive = read_table(spark, lake_root, "gene_release")
    return successors(archive, *last_two_releases(archive))


def species_release_summary(spark: SparkSession, lake_root: str) -> DataFrame:
    """Number of genes, transcripts and translations of every species in every release, and the change since the one before.

    A species counts zero in releases that lack it.
    """
    genes = read_table(spark, lake_root, "gene_release").select(
        "species", "release", F.lit("Gene").alias("kind"), F.col("gene_id").alias("id"))
    features = read_table(spark, lake_root, "feature_release").select(
        "species", "release", F.col("feature_type").alias("kind"), F.col("feature_id").alias("id"))
    kinds = {"genes": "Gene", "transcripts": "Transcript", "translations": "Translation"}
    counts = (genes.unionByName(features).distinct().groupBy("species", "release")
              .agg(*[F.count_if(F.col("kind") == kind).alias(name) for name, kind in kinds.items()]))
    # There are only ever as many releases as were published.
    releases = F.array(*[F.lit(r[0]) for r in counts.select("release").distinct().collect()]).cast("array<long>")
    every = counts.select("species").distinct().withColumn("release", F.explode(releases))
    before = Window.partitionBy("species").orderBy("release")
    sizes = every.join(counts, ["species", "release"], "left").na.fill(0, list(kinds))
    return sizes.select("species", "release", *kinds,
                        *[(F.col(c) - F.lag(c).over(before)).alias(f"{c}_change") for c in kinds])
