import pytest
from pyspark.sql import functions as F

from lakefold.operators.graph import ancestors
from lakefold.plans import ontology, ontology_sql
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (ontology.term_ancestor_gene_counts, ontology_sql.TERM_ANCESTOR_GENE_COUNTS_SQL),
    (ontology.ontology_term_names, ontology_sql.ONTOLOGY_TERM_NAMES_SQL)])
def test_matches_sql(spark, sf, job, sql):
    assert assert_same_rows(job(spark, data_dir(sf)), data_dir(sf), sql)


def test_ancestors_with_several_parents_cycles_and_absent_parents(spark):
    edges = {"a": ["b", "c", None], "b": ["d"], "c": ["d"], "d": ["e"], "e": ["f"], "x": ["y"], "y": ["z"], "z": ["x", "a"],
             "s": ["s"], None: ["a"]}
    rows = [(n, p) for n, parents in edges.items() for p in parents for _ in (1, 2)]
    want = set()
    for node in filter(None, edges):
        waiting = [p for p in edges[node] if p]
        while waiting:
            ancestor = waiting.pop()
            if (node, ancestor) not in want:
                want.add((node, ancestor))
                waiting += [p for p in edges.get(ancestor, []) if p]
    got = [tuple(r) for r in ancestors(spark.createDataFrame(rows, "node string, parent string")).collect()]
    assert len(got) == len(want) and set(got) == want
    assert ancestors(spark.createDataFrame([], "node string, parent string")).count() == 0


def test_broader_terms_are_gathered_in_bounded_tasks_without_a_shuffle_of_them(spark):
    profiles = spark.range(400).selectExpr("'s' AS species", "id AS profile", "2L AS n", "array('a', concat('t', id)) AS go_terms")
    above = F.broadcast(spark.createDataFrame([("a", ["b", "c"])], "term string, ancestors array<string>"))
    counts = ontology.profile_term_counts(profiles, above, terms_per_task=100)
    got = {r.term: (r.genes, r.direct_genes) for r in counts.collect()}
    assert got == {"a": (800, 800), "b": (800, 0), "c": (800, 0)} | {f"t{i}": (2, 2) for i in range(400)}
    plan = counts._jdf.queryExecution().sparkPlan().toString()
    dealt = counts._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert "REPARTITION_BY_NUM" in dealt and dealt.count("Exchange hashpartitioning") == 2, plan
