from pyspark.sql.classic.dataframe import DataFrame

from lakefold.sources.layout import TableLayout, ingest_sources, lake_columns


def test_columns_are_renamed_and_looked_up_without_changing_rows(spark):
    tables = {
        "area": spark.createDataFrame([(1, "a", 7), (1, "a", 7), (2, "b", None), (3, "c", 9)], "id int, label string, kind int"),
        "kinds": spark.createDataFrame([(7, 1, "x"), (7, 1, "x"), (8, 2, "y")], "kind int, owner int, label string"),
    }
    layout = TableLayout("area", {"seq_region_id": "id", "name": "label"}, "kinds", "kind",
                         {"species_id": "owner", "coord_system": "label"})
    got = lake_columns(tables.get, "seq_region", layout)
    assert got.columns == ["seq_region_id", "name", "kind", "species_id", "coord_system"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [
        (1, "a", 7, 1, "x"), (1, "a", 7, 1, "x"), (2, "b", None, None, None), (3, "c", 9, None, None)]))


def test_ingesting_a_database_again_replaces_only_its_rows(spark, scratch):
    def source(*ids):
        rows = {"gene": [(i,) for i in ids], "external_db": [(5,)]}
        return lambda table: spark.createDataFrame(rows[table], "id int")
    read = lambda name: sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/{name}.parquet").collect())
    ingest_sources({"one": source(1, 1), "two": source(1, 2)}, scratch, tables=["gene", "external_db"], databases_per_job=1)
    assert read("gene") == [(1, "one"), (1, "one"), (1, "two"), (2, "two")] and read("external_db") == [(5,)]
    ingest_sources({"two": source(3)}, scratch, tables=["gene", "external_db"])
    assert read("gene") == [(1, "one"), (1, "one"), (3, "two")]


def test_one_join_looks_up_facts_of_all_databases(spark, scratch, monkeypatch):
    def source(owner):
        tables = {"seq_region": spark.createDataFrame([(1, 7), (2, 8), (2, 8)], "seq_region_id int, kind int"),
                  "kinds": spark.createDataFrame([(7, owner), (7, owner)], "kind int, owner int")}
        return tables.get
    joins, join = [], DataFrame.join
    monkeypatch.setattr(type(spark.range(0)), "join", lambda *a, **k: joins.append(1) or join(*a, **k))
    layout = {"seq_region": TableLayout(lookup="kinds", lookup_key="kind", looked_up={"species_id": "owner"})}
    ingest_sources({f"db{i}": source(i) for i in range(4)}, scratch, layout, ["seq_region"])
    got = spark.read.parquet(f"{scratch}/seq_region.parquet").select("database_name", "seq_region_id", "species_id").collect()
    assert len(joins) == 1
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        row for i in range(4) for row in ((f"db{i}", 1, i), (f"db{i}", 2, None), (f"db{i}", 2, None))]))
