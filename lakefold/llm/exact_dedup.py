"""Exact duplicates by sorting content: equal texts end up next to each other and are compared in full.

The rows are range-partitioned at sampled splitters of (first characters, SHA-256) and sorted within their range;
neighbours whose whole normalised texts are equal form a group. Splitters stay short however long the texts are. A
text that makes up a large part of the corpus would fill one range, so its rows are dealt to several, and the groups
found there are put together through their digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefold.sources.lake import read_table

#: Characters of the text that lead the sort key.
LEAD = 32
#: Rows looked at to find texts with very many copies, and the copies among them that make a text such a one. At most
#: SAMPLE_ROWS / SAMPLE_COPIES texts can qualify. This decides only where rows are sorted, never what is equal.
SAMPLE_ROWS, SAMPLE_COPIES = 20_000, 10
#: Ranges that the rows of such a text are dealt to.
SPREAD = 64


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " ")


def _frequent_digests(docs: DataFrame) -> list[str]:
    rows = docs.count()
    sample = docs.sample(min(1.0, SAMPLE_ROWS / rows), seed=7) if rows > SAMPLE_ROWS else docs
    counts = sample.groupBy("_digest").count().where(F.col("count") >= SAMPLE_COPIES)
    return [r["_digest"] for r in counts.select("_digest").collect()]


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", carry: bool = False) -> DataFrame:
    """One row per input row: `doc_id, keep_id, group_size, kept, text_sha256`, and with `carry` the whole `row`.

    Texts are equal when they are identical after white-space normalisation. `keep_id` is the smallest id of the
    group. A null text counts as empty. Rows without an id come last: one of them stays only if its group has no
    other. Of repeated rows with the smallest id, one stays. An empty table gives no rows. Other columns, whatever
    their names, are only in `row`.
    """
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"),
                       *([F.struct(*(docs[c] for c in docs.columns)).alias("_row")] if carry else []))
    norm = normalised(F.col("_text"))
    rows = rows.withColumns({"_digest": F.sha2(norm, 256), "_lead": F.substring(norm, 1, LEAD)})
    frequent = _frequent_digests(rows.select("_digest"))
    slot = F.pmod(F.xxhash64("_id"), F.lit(SPREAD)).cast("int")
    keyed = rows.withColumn("_slot", F.when(F.col("_digest").isin(frequent), slot).otherwise(0) if frequent
                            else F.lit(0))
    # The window finds its groups by comparing neighbours, and asks for no exchange beyond the range partitioning.
    ranked = Window.partitionBy("_lead", "_digest", "_slot", "_norm").orderBy(F.col("_id").asc_nulls_last())
    same = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sorted_rows = (keyed.repartitionByRange("_lead", "_digest", "_slot").withColumn("_norm", norm)
                   .withColumns({"_keep": F.min("_id").over(same), "_size": F.count(F.lit(1)).over(same),
                                 "_rank": F.row_number().over(ranked)}))
    if frequent:
        whole = (rows.where(F.col("_digest").isin(frequent)).groupBy("_digest")
                 .agg(F.min("_id").alias("_all_keep"), F.count(F.lit(1)).alias("_all_size")))
        sorted_rows = (sorted_rows.join(F.broadcast(whole), "_digest", "left")
                       .withColumns({"_size": F.coalesce("_all_size", "_size"),
                                     "_keep": F.coalesce("_all_keep", "_keep")}))
    return sorted_rows.select(
        F.col("_id").alias("doc_id"), F.col("_keep").alias("keep_id"), F.col("_size").alias("group_size"),
        (F.col("_id").eqNullSafe(F.col("_keep")) & (F.col("_rank") == 1)).alias("kept"),
        F.col("_digest").alias("text_sha256"), *([F.col("_row").alias("row")] if carry else []))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that stay when each text is kept once, with all their columns."""
    return exact_duplicates(docs, carry=True).where("kept").select("row.*")


def document_copies(spark: SparkSession, corpus: str) -> DataFrame:
    """For every document the copy that stays, and how many rows share its text."""
    return exact_duplicates(read_table(spark, corpus, "documents"))


DOCUMENT_COPIES_SQL = r"""
WITH t AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[ \t\n\x0B\f\r]+', ' ', 'g') AS norm FROM documents
), g AS (
    SELECT *, min(doc_id) OVER (PARTITION BY norm) AS keep_id, count(*) OVER (PARTITION BY norm) AS group_size FROM t
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(norm) AS text_sha256 FROM g
"""
