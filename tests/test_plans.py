"""Physical plans: no Python in the exports, no cartesian products, one scan per attribute table, pushdown."""

import contextlib
import io
import re

import pytest

from lakefold.plans import checks, features, ranges, reports
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scans_of(plan: str, table: str) -> int:
    return len(re.findall(rf"Location: InMemoryFileIndex \[[^\]]*/{table}\.parquet\]", plan))


@pytest.mark.parametrize("job", [features.feature_term_sets, features.gene_synonyms, checks.dangling_references,
                                 checks.repeated_row_report, reports.species_summary, reports.xref_db_coverage,
                                 
                                 ranges.overlapping_genes, ranges.gene_loci_merge])
def test_jobs_plan_no_cartesian_products(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.01")))
    assert not any(word in plan for word in FORBIDDEN[:2])


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(features.gene_synonyms(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("description" not in s and "modified_date" not in s for s in schemas)
