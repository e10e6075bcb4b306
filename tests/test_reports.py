import glob

import pytest
from pyspark.sql import functions as F

from lakefold.plans import reports, reports_sql, snapshots
from lakefold.sinks.keyed import read_keyed
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (reports.species_summary, reports_sql.SPECIES_SUMMARY_SQL),
    (reports.biotype_counts, reports_sql.BIOTYPE_COUNTS_SQL),
    (reports.gene_length_stats, reports_sql.GENE_LENGTH_STATS_SQL),
    (reports.transcripts_per_gene, reports_sql.TRANSCRIPTS_PER_GENE_SQL),
    (reports.go_term_gene_counts, reports_sql.GO_TERM_GENE_COUNTS_SQL),
    (reports.top_go_terms_per_species, reports_sql.TOP_GO_TERMS_PER_SPECIES_SQL),
    (reports.mane_coverage, reports_sql.MANE_COVERAGE_SQL),
    (reports.gc_content_by_biotype, reports_sql.GC_CONTENT_BY_BIOTYPE_SQL),
    (reports.region_gene_density, reports_sql.REGION_GENE_DENSITY_SQL),
    (reports.xref_db_coverage, reports_sql.XREF_DB_COVERAGE_SQL),
]


@pytest.mark.parametrize("lake", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, lake, job, sql):
    root = data_dir(lake)
    assert assert_same_rows(job(spark, root), root, sql) > 0


@pytest.mark.parametrize("lake", ["sf0.01", "odd"])
def test_current_snapshot_matches_sql(spark, scratch, lake):
    root = data_dir(lake)
    assert_same_rows(snapshots.gene_current_snapshot(spark, root, scratch), root, reports_sql.GENE_CURRENT_SNAPSHOT_SQL)


def test_merge_is_order_and_split_independent_and_keeps_stored_genes(spark, scratch):
    genes = spark.read.parquet(f"{data_dir('odd')}/gene.parquet")
    whole = sorted(map(str, snapshots.current_genes(genes).collect()))
    path = f"{scratch}/gene_current"
    stored = lambda: sorted(map(str, read_keyed(spark, path, genes.schema).collect()))
    files = lambda: set(glob.glob(f"{path}/**/*.parquet", recursive=True))
    a, b, c = genes.randomSplit([0.3, 0.3, 0.4], seed=7)
    for part in (c, a, b):
        snapshots.merge_current_genes(path, part)
    assert stored() == whole
    before = files()
    for _ in range(3):
        snapshots.merge_current_genes(path, genes)
    assert stored() == whole and len(files()) <= len(before)
    # A single changed gene rewrites one bucket and leaves the files of all others alone.
    before = files()
    newer = genes.limit(1).withColumn("modified_date", F.lit("2030-01-01").cast("timestamp"))
    snapshots.merge_current_genes(path, newer)
    buckets = {f.rsplit("/", 2)[1] for f in files() ^ before}
    assert len(buckets) == 1 and len(stored()) == len(whole) and str(newer.head()) in stored()
    snapshots.merge_current_genes(path, genes.limit(0))
    assert len(stored()) == len(whole)


@pytest.mark.parametrize("lake", ["sf0.01", "odd"])
def test_superseded_rows_match_sql(spark, lake):
    root = data_dir(lake)
    assert assert_same_rows(snapshots.superseded_gene_rows(spark, root), root,
                            reports_sql.SUPERSEDED_GENE_ROWS_SQL) > 0
