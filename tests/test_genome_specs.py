import pytest
from lakefold.plans.genome_specs import for_each_genome, manifest_spec_export
from lakefold.plans.genome_specs_sql import MANIFEST_SPEC_EXPORT_SQL
from lakefold.sources.lake import Lake
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_specs_of_all_genomes(spark, sf):
    assert assert_same_rows(manifest_spec_export(spark, data_dir(sf)), data_dir(sf), MANIFEST_SPEC_EXPORT_SQL)


def _scans(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")


def test_markers_in_text_and_comments_stay(spark):
    genomes = spark.createDataFrame([("d", "it's")], "database_name string, species string")
    sql = "SELECT 1 AS id, ':production_name' AS text, :production_name AS species_name, :n AS n -- :production_name"
    row = for_each_genome(Lake(spark, data_dir("sf0.001")), genomes, sql, {"n": 5}).head()
    assert tuple(row) == ("d", "it's", 1, ":production_name", "it's", 5)
