import pytest
from pyspark.sql import functions as F

from lakefold.operators.intervals import best_overlaps
from lakefold.plans import releases, releases_sql
from lakefold.sources.lake import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (releases.gene_export_diff, releases_sql.GENE_EXPORT_DIFF_SQL),
    (releases.retired_gene_successors, releases_sql.RETIRED_GENE_SUCCESSORS_SQL),
    (releases.species_release_summary, releases_sql.SPECIES_RELEASE_SUMMARY_SQL)])
def test_matches_sql(spark, sf, job, sql):
    assert assert_same_rows(job(spark, data_dir(sf)), data_dir(sf), sql)


def test_swapping_releases_only_swaps_added_and_removed(spark):
    archive = read_table(spark, data_dir("sf0.001"), "gene_release")
    old, new = releases.last_two_releases(archive)
    rows = lambda a, b, names: sorted((r.species, r.gene, names.get(r.change, r.change), r.changed_columns)
                                      for r in releases.diff_exports(archive, a, b).collect())
    assert rows(old, new, {}) == rows(new, old, {"added": "removed", "removed": "added"})


def test_only_a_final_number_is_a_version(spark):
    ids = ["A.3", "A", "A.b.12", "A.", "A.3\n", ".7", "A.3x", None]
    got = spark.createDataFrame([(i,) for i in ids], "id string").select(releases.unversioned(F.col("id"))).collect()
    assert [r[0] for r in got] == ["A", "A", "A.b", "A.", "A.3\n", "", "A.3x", None]


def test_best_overlap_over_many_bins_with_ties_and_touching_ranges(spark):
    own = spark.createDataFrame([(1, "r", 5, 95), (1, "r", 200, 220), (2, "r", 300, 310), (3, "q", 5, 95), (4, "r", 9, 2)],
                                "id int, region string, start long, end long")
    others = spark.createDataFrame([("b", "r", 1, 24), ("a", "r", 86, 150), ("c", "r", 201, 220), ("d", "r", 201, 220),
                                    ("e", "r", 310, 400), ("f", "r", 100, 199)], "name string, region string, start long, end long")
    got = best_overlaps(own, others, ["region"], ["id"], "name", "start", "end", bin_size=10)
    assert sorted(tuple(r) for r in got.collect()) == [(1, "b", 20), (2, "e", 1)]
