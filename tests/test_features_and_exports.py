import os

import pytest

from lakefold.operators.joins import follow_reference, referenced_rows
from lakefold.plans import features, features_sql
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (features.region_species_scope, features_sql.REGION_SPECIES_SCOPE_SQL),
    (features.gene_transcript_ids, features_sql.GENE_TRANSCRIPT_IDS_SQL),
    (features.gene_go_terms, features_sql.GENE_GO_TERMS_SQL),
    (features.transcript_go_terms, features_sql.TRANSCRIPT_GO_TERMS_SQL),
    (features.feature_term_sets, features_sql.FEATURE_TERM_SETS_SQL),
    (features.gene_attribute_sets, features_sql.GENE_ATTRIBUTE_SETS_SQL),
    (features.transcript_attribute_sets, features_sql.TRANSCRIPT_ATTRIBUTE_SETS_SQL),
    (features.gene_synonyms, features_sql.GENE_SYNONYMS_SQL),
    (features.versioned_stable_ids, features_sql.VERSIONED_STABLE_IDS_SQL),
    (features.lookup_fold_attach, features_sql.LOOKUP_FOLD_ATTACH_SQL),
]


@pytest.mark.parametrize("lake", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_lookup_jobs_match_sql(spark, lake, job, sql):
    root = data_dir(lake)
    assert assert_same_rows(job(spark, root), root, sql) > 0


def test_references_are_followed_like_joins(spark):
    rows = spark.createDataFrame([("d", 1, "old", 7), ("d", 1, "new", 8), ("d", 1, "new", 8), ("d", 2, "none", None),
                                  ("d", 3, "lost", 9), ("e", 1, "other", 7)],
                                 "database_name string, id long, tag string, ref long")
    target = spark.createDataFrame([("d", 7, "a"), ("d", 8, "b"), ("d", 8, "b"), ("d", 6, "c")],
                                   "database_name string, ref long, name string")
    keys = ["database_name", "id"]
    wide = rows.join(referenced_rows(rows, target, keys, "ref"), keys, "left")
    for required, how in ((False, "left"), (True, "inner")):
        joined = rows.join(target, ["database_name", "ref"], how).select(*keys, "tag", "name")
        assert (sorted(map(repr, follow_reference(wide, "ref", required).collect()))
                == sorted(map(repr, joined.collect())))
