import math
from collections import defaultdict

from lakefold.operators.sketches import similar_pairs
from lakefold.plans import approximate, approximate_sql, features_sql
from lakefold.plans.reports_sql import DSCOPE_CTE, SCOPED_CUR_CTE
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_rows


def test_cooccurrence_matches_sql(spark):
    for lake in ("sf0.01", "odd"):
        root = data_dir(lake)
        assert assert_same_rows(approximate.go_term_cooccurrence(spark, root), root,
                                approximate_sql.GO_TERM_COOCCURRENCE_SQL) > 0


def test_distinct_estimates_within_five_percent(spark):
    root = data_dir("sf0.1")
    _, exact = duckdb_rows(root, approximate_sql.EXACT_DISTINCT_GO_TERMS_SQL)
    est = {r.species: r for r in approximate.approx_distinct_go_terms(spark, root).collect()}
    assert set(est) == {s for s, _, _ in exact}
    for species, terms, transcripts in exact:
        assert abs(est[species].est_terms - terms) <= 0.05 * terms
        assert abs(est[species].est_transcripts - transcripts) <= 0.05 * transcripts


def test_distinct_estimates_build_no_exact_sets(spark, capsys):
    approximate.approx_distinct_go_terms(spark, data_dir("sf0.01")).explain()
    plan = capsys.readouterr().out
    assert "approx_count_distinct" in plan and "collect_set" not in plan


def test_quantiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    _, rows = duckdb_rows(root, approximate_sql.SCOPED_CURRENT_LENGTHS_SQL)
    lengths = defaultdict(list)
    for species, length in rows:
        lengths[species].append(length)
    for r in approximate.approx_gene_length_quantiles(spark, root).collect():
        xs = sorted(lengths[r.species])
        n = len(xs)
        assert r.genes == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters_meet_guarantees(spark):
    root = data_dir("odd")
    _, exact = duckdb_rows(root, approximate_sql.EXACT_LINK_COUNTS_BY_LABEL_SQL)
    true = dict(exact)
    total = sum(true.values())
    got = approximate.heavy_hitter_xrefs(spark, root).collect()
    listed = {r.label for r in got}
    assert len(got) <= 20 and [r.rank for r in got] == list(range(1, len(got) + 1))
    assert all(label in listed for label, n in true.items() if n >= 0.02 * total)
    assert all(abs(r.est_links - true[r.label]) <= 0.001 * total and true[r.label] >= 0.01 * total for r in got)


def test_similar_profiles_have_no_false_pairs_and_high_recall(spark):
    root = data_dir("sf0.01")
    _, sets = duckdb_rows(root, f"""
        WITH {DSCOPE_CTE}, {features_sql.TERM_LINKS_CTE},
        g AS (SELECT DISTINCT d.species, g.database_name, g.gene_id FROM gene g
              JOIN dscope d ON d.database_name = g.database_name AND d.seq_region_id = g.seq_region_id),
        s AS (SELECT t.database_name, t.gene_id, list(DISTINCT l.display_label) AS terms FROM transcript t
              JOIN links l ON l.database_name = t.database_name AND l.transcript_id = t.transcript_id
              WHERE t.gene_id IS NOT NULL GROUP BY ALL)
        SELECT g.species, g.database_name, g.gene_id, s.terms FROM g JOIN s USING (database_name, gene_id)
        WHERE len(s.terms) >= 3""")
    by_species = defaultdict(list)
    for species, db, gid, terms in sets:
        by_species[species].append(((db, gid), set(terms)))
    target = {}
    for species, genes in by_species.items():
        for i, (ka, a) in enumerate(genes):
            for kb, b in genes[i + 1:]:
                j = len(a & b) / len(a | b)
                if j >= 0.8:
                    lo, hi = sorted([ka, kb])
                    target[(species, *lo, *hi)] = j
    got = {(r.species, r.database_a, r.gene_a, r.database_b, r.gene_b): r.jaccard
           for r in approximate.similar_go_profiles(spark, root).collect()}
    assert set(got) <= set(target)
    assert all(abs(got[k] - target[k]) < 1e-12 for k in got)
    assert len(got) >= 0.9 * len(target)


def test_equal_sets_are_compared_once_and_all_their_pairs_listed(spark):
    rows = [("x", 3, ["b", "a", "c"]), ("x", 1, ["a", "b", "c"]), ("x", 2, ["c", "b", "a"]), ("y", 4, ["a", "b", "c"]),
            ("x", 5, ["d", "e", "f"]), ("y", 6, ["a", "b", "c"])]
    pairs = similar_pairs(spark.createDataFrame(rows, "kind string, id int, terms array<string>"), ["kind"], "id", "terms", 0.8)
    assert pairs.columns == ["kind", "id_a", "id_b", "jaccard"]
    assert sorted(map(tuple, pairs.collect())) == [("x", 1, 2, 1), ("x", 1, 3, 1), ("x", 2, 3, 1), ("y", 4, 6, 1)]


def test_sample_is_reproducible_and_sized(spark):
    root = data_dir("sf0.1")
    a = approximate.gene_sample_per_species(spark, root, seed=3)
    b = approximate.gene_sample_per_species(spark, root.rstrip("/"), seed=3).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    _, pop = duckdb_rows(root, f"WITH {SCOPED_CUR_CTE} SELECT species, count(DISTINCT (database_name, gene_id)) "
                               f"FROM scur GROUP BY ALL")
    counts = {r.species: 0 for r in a.select("species").distinct().collect()}
    for r in a.collect():
        counts[r.species] += 1
    for species, n in pop:
        k = counts.get(species, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert a.count() == a.select("database_name", "gene_id").distinct().count()
