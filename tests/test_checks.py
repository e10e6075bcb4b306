import pytest

from lakefold.plans import checks, checks_sql
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (checks.canonical_transcript_orphans, checks_sql.CANONICAL_TRANSCRIPT_ORPHANS_SQL),
    (checks.orphan_transcripts, checks_sql.ORPHAN_TRANSCRIPTS_SQL),
    (checks.orphan_translations, checks_sql.ORPHAN_TRANSLATIONS_SQL),
    (checks.unscoped_features, checks_sql.UNSCOPED_FEATURES_SQL),
    (checks.production_name_conflicts, checks_sql.PRODUCTION_NAME_CONFLICTS_SQL),
    (checks.dangling_references, checks_sql.DANGLING_REFERENCES_SQL),
    (checks.repeated_row_report, checks_sql.REPEATED_ROW_REPORT_SQL),
    (checks.transcript_gene_consistency, checks_sql.TRANSCRIPT_GENE_CONSISTENCY_SQL),
    (checks.gc_content_parse_check, checks_sql.GC_CONTENT_PARSE_CHECK_SQL),
    (checks.attribute_code_usage, checks_sql.ATTRIBUTE_CODE_USAGE_SQL),
    (checks.mirna_coordinate_check, checks_sql.MIRNA_COORDINATE_CHECK_SQL),
    (checks.canonical_transcript_mismatch, checks_sql.CANONICAL_TRANSCRIPT_MISMATCH_SQL),
]


@pytest.mark.parametrize("lake", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_checks_match_sql(spark, lake, job, sql):
    root = data_dir(lake)
    assert assert_same_rows(job(spark, root), root, sql) > 0


def test_quarantine_splits_every_row_once(spark, scratch):
    root = data_dir("odd")
    quarantined = checks.gene_validation_quarantine(spark, root, scratch)
    assert_same_rows(quarantined, root, checks_sql.GENE_VALIDATION_QUARANTINE_SQL)
    valid = spark.read.parquet(f"{scratch}/gene_valid")
    gene = spark.read.parquet(f"{root}/gene.parquet")
    assert valid.count() + quarantined.count() == gene.count()
    assert valid.columns == gene.columns
    assert valid.exceptAll(gene).count() == 0
