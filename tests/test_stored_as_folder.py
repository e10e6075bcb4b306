"""Tables of a large lake are folders of part files; streams must read them like single files."""

import os

from lakefold.streaming.changelog import run_to_end, stream_table
from tests.conftest import data_dir


def test_stream_reads_files_folders_and_partitioned_folders(spark, scratch):
    genes = spark.read.parquet(f"{data_dir('sf0.001')}/gene.parquet")
    genes.repartition(3).write.parquet(f"{scratch}/parts/gene.parquet")
    genes.write.partitionBy("database_name").parquet(f"{scratch}/split/gene.parquet")
    for i, lake in enumerate((data_dir("sf0.001"), f"{scratch}/parts", f"{scratch}/split")):
        out = os.path.join(scratch, f"out{i}")
        writer = stream_table(spark, lake, "gene").writeStream.format("parquet").option("path", out)
        run_to_end(writer, f"{out}-state")
        assert spark.read.parquet(out).select(genes.columns).exceptAll(genes).count() == 0
        assert spark.read.parquet(out).count() == genes.count()
