"""Current-state tables built from rows that arrive with late corrections.

The newest row of each key wins. The choice is a `max` over an ordering struct, an aggregate that Spark combines
on the map side, so a key with many corrections never gathers all its rows in one task, and merging is
associative, commutative and idempotent: any split of the rows, in any order, merged any number of times, gives
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.session import scratch_path
from lakefold.sinks.keyed import read_keyed, upsert
from lakefold.sources.lake import Lake

GENE_KEY = ["database_name", "gene_id"]
# Which of two rows of one gene is newer: greater modified_date, then greater version, then the description that
# sorts last; nulls count lowest. The remaining columns only break ties between rows that differ elsewhere.
GENE_RECENCY = ["modified_date", "version", "description"]


def latest_rows(rows: DataFrame, keys: list[str], recency: list[str]) -> DataFrame:
    """One row per key: the greatest by `recency` (nulls lowest), then by the other columns; repeats collapse."""
    rest = [c for c in rows.columns if c not in keys and c not in recency]
    best = F.max(F.struct(*[F.col(c) for c in recency + rest])).alias("_best")
    return (rows.groupBy(*keys).agg(best)
            .select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in rows.columns]))


def current_genes(genes: DataFrame) -> DataFrame:
    """The current gene table: one row per (database_name, gene_id), the most recently modified row winning."""
    return latest_rows(genes, GENE_KEY, GENE_RECENCY)


def merge_current_genes(path: str, changes: DataFrame) -> None:
    """Apply gene rows to the current gene table at `path`; applying the same rows again changes nothing."""
    upsert(path, changes, GENE_KEY, current_genes)


def gene_current_snapshot(spark: SparkSession, lake_root: str, out_root: str | None = None) -> DataFrame:
    """Merge the lake's gene rows into the current gene table at `<out_root>/gene_current` and return the table. Genes that
    it already holds from earlier runs stay, unless a newer row replaces them."""
    path = f"{out_root or scratch_path(spark, 'snapshot')}/gene_current"
    genes = Lake(spark, lake_root).gene
    merge_current_genes(path, genes)
    return read_keyed(spark, path, genes.schema)


def superseded_gene_rows(spark: SparkSession, lake_root: str) -> DataFrame:
    """Gene rows replaced by a later correction, with the fields the correction changed.

    Exports carry every stored gene row, so a gene corrected after loading appears with its old values too. One
    row per distinct stored row that differs from its gene's current row: its modified_date, the current row's,
    and `changed`, the sorted names of the columns whose values differ (nulls compare equal to nulls).
    """
    genes = Lake(spark, lake_root).gene
    current = current_genes(genes)
    compared = [c for c in genes.columns if c not in GENE_KEY]
    cur = current.select(*GENE_KEY, *[F.col(c).alias(f"_cur_{c}") for c in compared])
    pairs = genes.distinct().join(cur, GENE_KEY)
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_cur_{c}")), F.lit(c)) for c in compared]),
                       lambda x: x.isNotNull())
    return (pairs.withColumn("changed", F.array_sort(changed)).where(F.size("changed") > 0)
            .select("database_name", "gene_id", "modified_date",
                    F.col("_cur_modified_date").alias("current_modified_date"), "changed"))
