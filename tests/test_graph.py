from pyspark.sql import functions as F

from lakefold.operators.graph import chase_roots, connected_components
from lakefold.plans import families
from tests.conftest import data_dir
from tests.oracle import duckdb_rows


def follow(parent, node):
    seen, depth, cur = {node}, 0, node
    while cur in parent:
        cur = parent[cur]
        depth += 1
        if cur in seen:
            return None, None, True
        seen.add(cur)
    return cur, depth, False


def test_chase_roots_matches_following_pointers(spark):
    parent = {1: 2, 2: 3, 3: 4, 5: 4, 6: 7, 7: 6, 8: 6, 9: 9, 10: 11}
    df = spark.createDataFrame(list(parent.items()), "node long, parent long")
    got = {r.node: (r.root, r.depth, r.cycle) for r in chase_roots(df).collect()}
    assert got == {n: follow(parent, n) for n in parent}


def test_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 6), (7, 8), (8, 9), (9, 7), (10, 3)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        root[max(ra, rb)] = min(ra, rb)
    assert got == {n: min(m for m in root if find(m) == find(n)) for n in root}


def test_projection_roots_match_brute_force(spark):
    root_dir = data_dir("odd")
    _, rows = duckdb_rows(root_dir, """
        WITH c AS (SELECT DISTINCT a.database_name, a.gene_id, a.value FROM gene_attrib a
                   JOIN attrib_type t USING (attrib_type_id) WHERE t.code = 'proj_parent_g'),
        p AS (SELECT DISTINCT stable_id, database_name, gene_id FROM gene WHERE stable_id IS NOT NULL)
        SELECT c.database_name, c.gene_id, min((p.database_name, p.gene_id)) AS parent
        FROM c JOIN p ON p.stable_id = c.value GROUP BY ALL""")
    parent = {(db, gid): tuple(par.values()) if isinstance(par, dict) else tuple(par) for db, gid, par in rows}
    want = {}
    for node in parent:
        r, d, cyc = follow(parent, node)
        want[node] = (r[0] if r else None, r[1] if r else None, d, cyc)
    got = {(r.database_name, r.gene_id): (r.root_database, r.root_gene_id, r.depth, r.cycle)
           for r in families.projection_chain_roots(spark, root_dir).collect()}
    assert got == want


def test_families_are_closed_under_their_links(spark):
    out = families.gene_family_components(spark, data_dir("sf0.01"))
    sizes = out.groupBy("family").agg(F.count(F.lit(1)).alias("n"), F.min("size").alias("lo"),
                                      F.max("size").alias("hi")).collect()
    assert sizes and all(r.n == r.lo == r.hi and r.n >= 2 for r in sizes)
    assert out.count() == out.select("database_name", "gene_id").distinct().count()


def test_families_match_union_find(spark):
    from lakefold.plans.reports_sql import DSCOPE_CTE, SCOPED_CUR_CTE
    root_dir = data_dir("odd")
    _, nodes = duckdb_rows(root_dir, f"""
        WITH {DSCOPE_CTE}
        SELECT g.database_name, g.gene_id, min(g.stable_id) FROM gene g
        JOIN dscope d ON d.database_name = g.database_name AND d.seq_region_id = g.seq_region_id
        WHERE g.stable_id IS NOT NULL GROUP BY ALL""")
    _, symbols = duckdb_rows(root_dir, f"""
        WITH {SCOPED_CUR_CTE}
        SELECT DISTINCT c.database_name, c.gene_id, c.species,
               regexp_replace(lower(x.display_label), '^\\s+|\\s+$', '', 'g')
        FROM scur c JOIN xref x ON x.database_name = c.database_name AND x.xref_id = c.display_xref_id""")
    _, parents = duckdb_rows(root_dir, """
        WITH c AS (SELECT DISTINCT a.database_name, a.gene_id, a.value FROM gene_attrib a
                   JOIN attrib_type t USING (attrib_type_id) WHERE t.code = 'proj_parent_g')
        SELECT DISTINCT c.database_name, c.gene_id, g.database_name, g.gene_id
        FROM c JOIN gene g ON g.stable_id = c.value""")
    stable = {(db, gid): sid for db, gid, sid in nodes}
    root = {n: n for n in stable}

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    def union(a, b):
        if a in stable and b in stable:
            root[find(a)] = find(b)
    by_key = {}
    for db, gid, species, key in symbols:
        by_key.setdefault(key, []).append(((db, gid), species))
    for members in by_key.values():
        for na, sa in members:
            for nb, sb in members:
                if sa != sb:
                    union(na, nb)
    for cdb, cgid, pdb, pgid in parents:
        union((cdb, cgid), (pdb, pgid))
    groups = {}
    for n in stable:
        groups.setdefault(find(n), []).append(n)
    want = {}
    for members in groups.values():
        if len(members) >= 2:
            fam = min(stable[m] for m in members)
            for m in members:
                want[m] = (fam, len(members))
    got = {(r.database_name, r.gene_id): (r.family, r.size)
           for r in families.gene_family_components(spark, root_dir).collect()}
    assert got == want


def test_edges_are_computed_once_for_both_directions(spark):
    from lakefold.operators.graph import connected_components
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    edges = spark.createDataFrame([(1, 2), (2, 3), (7, 8)], "src int, dst int").mapInArrow(count, "src int, dst int")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)}
    assert seen.value == 3
