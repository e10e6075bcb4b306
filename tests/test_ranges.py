import pytest

from lakefold.operators.intervals import overlap_pairs
from lakefold.plans import ranges, ranges_sql
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (ranges.overlapping_genes, ranges_sql.OVERLAPPING_GENES_SQL),
    (ranges.gene_loci_merge, ranges_sql.GENE_LOCI_MERGE_SQL),
    (ranges.gene_clusters_by_gap, ranges_sql.GENE_CLUSTERS_BY_GAP_SQL),
]


@pytest.mark.parametrize("lake", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ranges_match_sql(spark, lake, job, sql):
    root = data_dir(lake)
    assert assert_same_rows(job(spark, root), root, sql) > 0


def test_overlap_pairs_match_brute_force_across_bins(spark):
    rows = [(1, 1, 10), (2, 10, 10), (3, 11, 250), (4, 95, 105), (5, 300, 200), (6, 1, 1000), (7, 999, 999)]
    df = spark.createDataFrame([("g", *r) for r in rows], "grp string, id long, s long, e long")
    got = {(r.id_a, r.id_b, r.overlap) for r in overlap_pairs(df, ["grp"], "id", "s", "e", bin_size=7).collect()}
    want = set()
    for i, sa, ea in rows:
        for j, sb, eb in rows:
            if i < j and sa <= ea and sb <= eb and max(sa, sb) <= min(ea, eb):
                want.add((i, j, min(ea, eb) - max(sa, sb) + 1))
    assert got == want


def test_sweep_spread_over_many_slices_matches_a_sequential_scan(spark):
    import random
    from lakefold.operators.intervals import sweep_groups
    rnd = random.Random(5)
    rows = []
    for g in ("a", "b"):
        for i in range(400):
            s = rnd.randint(1, 20000)
            rows.append((g, i, s, s + rnd.randint(-5, 300)))
    df = spark.createDataFrame(rows, "g string, id long, s long, e long")
    for gap in (0, 50):
        got = {(r.g, r.id): r._run for r in sweep_groups(df, ["g"], "s", "e", gap, ["e", "id"], slices=7).collect()}
        want = {}
        for g in ("a", "b"):
            run, top = 0, None
            for _, i, s, e in sorted((x for x in rows if x[0] == g), key=lambda x: (x[2], x[3], x[1])):
                if top is None or s - top > gap:
                    run += 1
                top = e if top is None else max(top, e)
                want[(g, i)] = run
        assert got == want


def test_number_rows_over_many_slices(spark):
    from pyspark.sql import functions as F
    from lakefold.operators.intervals import number_rows
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"), F.lit("x").alias("v"))
    got = sorted((r._position, r.k) for r in number_rows(df, [F.col("k").asc()], slices=9).collect())
    assert got == [(i + 1, i) for i in range(1000)]
