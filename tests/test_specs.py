from lakefold.plans import specs
from lakefold.sources.lake import Lake
from lakefold.sources.sql import register_lake_views
from tests.conftest import data_dir


def test_fold_attach_golden_case(spark):
    """Lookup rows with a null are dropped whole; sets are independent; unmatched and null keys get []."""
    main = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, "e")], "id bigint, tag string")
    lookup = spark.createDataFrame(
        [(1, "x", 10), (1, "x", 20), (1, "y", 10), (1, "z", None), (2, None, 30), (3, "", 40), (None, "n", 50),
         (9, "o", 60)], "k bigint, p string, q bigint")
    main.createOrReplaceTempView("fold_main")
    lookup.createOrReplaceTempView("fold_lookup")
    spec = {"data_type": "t", "main_sql": "SELECT * FROM fold_main",
            "supplementary_data": {"l": "SELECT k, p, q FROM fold_lookup"}}
    got = sorted((r.id is None, r.id, r.tag, list(r.p), list(r.q), r.species)
                 for r in specs.run_spec(spark, spec, "alpha").collect())
    assert got == [
        (False, 1, "a", ["x", "y"], [10, 20], "alpha"),
        (False, 1, "b", ["x", "y"], [10, 20], "alpha"),
        (False, 2, "c", [], [], "alpha"),
        (False, 3, "e", [""], [40], "alpha"),
        (True, None, "d", [], [], "alpha"),
    ]


def test_positional_and_named_parameters(spark):
    spark.createDataFrame([(1, "G1"), (2, "G2")], "gene_id bigint, sid string").createOrReplaceTempView("p_genes")
    spark.createDataFrame([(1, "c1", "v1"), (1, "c2", "v2"), (2, "c1", "v3")],
                          "gene_id bigint, code string, value string").createOrReplaceTempView("p_attrs")
    spec = {"data_type": "t", "main_sql": "SELECT gene_id, sid FROM p_genes",
            "supplementary_data": {
                "pos": ["SELECT gene_id, value AS by_position FROM p_attrs WHERE code = ?", ["c1"]],
                "named": ["SELECT gene_id, value AS by_name FROM p_attrs WHERE code = :c", {"c": "c2"}],
            }}
    got = {r.gene_id: (list(r.by_position), list(r.by_name)) for r in specs.run_spec(spark, spec, "s").collect()}
    assert got == {1: (["v1"], ["v2"]), 2: (["v3"], [])}


def test_spec_export_writes_one_partition_per_species(spark, scratch):
    out = specs.spec_export(spark, data_dir("sf0.001"), out_root=scratch)
    lake = Lake(spark, data_dir("sf0.001"))
    assert {"gene_id", "synonym", "alternative_name", "species"} <= set(out.columns)
    species = {r.species for r in out.select("species").distinct().collect()}
    names = {r.meta_value for r in lake.meta.where("meta_key = 'species.production_name'").collect()}
    assert species <= names and species
    assert out.where("alternative_name IS NULL OR synonym IS NULL").count() == 0


def test_tables_are_read_once_for_all_species_with_the_rows_of_each(spark):
    lake = Lake(spark, data_dir("sf0.01"))
    register_lake_views(lake)
    names = sorted({r.meta_value for r in lake.meta.where("meta_key = 'species.production_name'").collect()})
    scans = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")
    together = specs.run_spec_for_all(spark, specs.GENE_NAMES_SPEC, names)
    assert scans(together) == scans(specs.run_spec_for_all(spark, specs.GENE_NAMES_SPEC, names[:1]))
    alone = [r for name in names for r in specs.run_spec(spark, specs.GENE_NAMES_SPEC, name).collect()]
    assert len(names) > 1 and sorted(map(str, alone)) == sorted(map(str, together.collect()))


def test_specs_with_and_without_the_species_in_their_queries(spark, scratch):
    spark.createDataFrame([("a", 1), ("b", 1), ("b", 2)], "owner string, id int").createOrReplaceTempView("s_main")
    spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], "owner string, id int, v string").createOrReplaceTempView("s_look")
    joined = "SELECT id FROM s_main WHERE owner = :production_name"
    nested = "SELECT id FROM s_main WHERE owner IN (SELECT owner FROM s_look WHERE owner = :production_name)"
    own, fixed = "SELECT id, v FROM s_look WHERE owner = :production_name", ["SELECT id, v AS w FROM s_look WHERE owner = ?", ["b"]]
    other = ["SELECT id, v AS z FROM s_look WHERE owner = :production_name", {"production_name": "a"}]
    expected = {("a", 1, ("x",), ("y",), ("x",)), ("b", 1, ("y",), ("y",), ("x",)), ("b", 2, (), (), ())}
    for i, sql in enumerate((joined, nested, "SELECT DISTINCT id FROM s_main")):
        spec = {"data_type": f"t{i}", "main_sql": sql, "supplementary_data": {"own": own, "fixed": fixed, "other": other}}
        rows = spark.read.parquet(specs.export_spec(spark, spec, ["a", "b"], scratch)).collect()
        got = [(r.species, r.id, tuple(r.v), tuple(r.w), tuple(r.z)) for r in rows]
        assert sorted(got) == sorted(expected | ({("a", 2, (), (), ())} if i == 2 else set()))


def test_sql_from_a_file_with_positional_values(spark, scratch):
    from lakefold.sources.sql import sql_query
    path = f"{scratch}/q.sql"
    with open(path, "w") as f:
        f.write("SELECT id FROM range(10) WHERE id >= ? AND id < ?")
    assert [r.id for r in sql_query(spark, path, [3, 5]).collect()] == [3, 4]
    assert sql_query(spark, "SELECT id FROM range(3) WHERE id > :n", {"n": 5}).count() == 0
