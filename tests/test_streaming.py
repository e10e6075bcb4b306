import pytest
from pyspark.sql import functions as F

from lakefold.sinks.keyed import read_keyed
from lakefold.streaming import jobs, jobs_sql
from lakefold.streaming.changelog import table_writer
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    ("object_xref", jobs.transcript_go_sets_stream, jobs_sql.STREAMING_TRANSCRIPT_GO_SETS_SQL),
    ("gene_attrib", jobs.gene_attribute_sets_stream, jobs_sql.STREAMING_GENE_ATTRIBUTE_SETS_SQL),
    ("gene", jobs.gene_upsert_stream, jobs_sql.STREAMING_GENE_UPSERT_SQL),
    ("gene", jobs.daily_gene_changes_stream, jobs_sql.STREAMING_DAILY_GENE_CHANGES_SQL),
    ("object_xref", jobs.link_counts_stream, jobs_sql.STREAMING_LINK_COUNTS_SQL),
]


def split_table(spark, root, name, folder, parts=4):
    """Write the table as several files in shuffled order, so the stream sees several batches."""
    table = spark.read.parquet(f"{root}/{name}.parquet")
    table.withColumn("_part", (F.rand(11) * parts).cast("int")).repartition(parts, "_part").drop("_part") \
        .orderBy(F.rand(5)).write.mode("overwrite").parquet(folder)
    return folder


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_stream_in_batches_equals_whole_table(spark, scratch, name, job, sql):
    root = data_dir("odd")
    source = split_table(spark, root, name, f"{scratch}/source")
    out = f"{scratch}/out"
    first = job(spark, root, out, source, 1)
    assert_same_rows(first, root, sql)
    again = job(spark, root, out, source, 1)
    assert_same_rows(again, root, sql)


def test_species_export_stream_equals_batch_export(spark, scratch):
    root = data_dir("sf0.001")
    source = split_table(spark, root, "meta", f"{scratch}/source", parts=3)
    counts = jobs.species_export_stream(spark, root, f"{scratch}/out", source, 1)
    assert_same_rows(counts, root, jobs_sql.STREAMING_SPECIES_EXPORT_SQL)


@pytest.mark.parametrize("name,job,sql", [CASES[0], CASES[2], CASES[4]], ids=["go_sets", "upsert", "link_counts"])
def test_restart_with_more_files_counts_each_row_once(spark, scratch, name, job, sql):
    root = data_dir("odd")
    table = spark.read.parquet(f"{root}/{name}.parquet").withColumn("_half", (F.rand(17) < 0.5).cast("int"))
    source, out = f"{scratch}/source", f"{scratch}/out"
    table.where("_half = 0").drop("_half").repartition(2).write.mode("append").parquet(source)
    job(spark, root, out, source, 1)
    table.where("_half = 1").drop("_half").repartition(3).write.mode("append").parquet(source)
    assert_same_rows(job(spark, root, out, source, 1), root, sql)


def test_streamed_table_holds_the_latest_batch_of_each_key_once(spark, scratch):
    path, ddl = f"{scratch}/table", "k long, v string"
    write = table_writer(path, ["k"])
    for batch, rows in enumerate([[(1, "a"), (2, "b")], [(1, "c")], [], [(3, "d")]]):
        for _ in range(2):  # each batch is replayed once
            write(spark.createDataFrame(rows, ddl), batch)
    schema = spark.createDataFrame([], ddl).schema
    assert sorted(tuple(r) for r in read_keyed(spark, path, schema).collect()) == [(1, "c"), (2, "b"), (3, "d")]
    assert read_keyed(spark, f"{scratch}/none", schema).count() == 0
