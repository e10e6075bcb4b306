"""A training corpus from raw documents: good texts, once each, without benchmark items, packed into sequences.

`run(spark, corpus)` reads `documents`, `labels` and `benchmark` of the folder `corpus`. After each stage the rows are
written to the shared checkpoint folder and read again, so a lost executor costs only the tasks it ran.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.llm.decontaminate import without_items
from lakefold.llm.exact_dedup import without_copies
from lakefold.llm.ngram_join import one_of_each_family
from lakefold.llm.packing import packed_sequences
from lakefold.llm.quality import THRESHOLD, quality_model
from lakefold.sinks.staging import stage
from lakefold.sources.lake import read_table


def good_quality(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. It learns from the labels of `documents`."""
    model = quality_model(read_table(spark, corpus, "documents"), read_table(spark, corpus, "labels"))
    return docs.where(model.column(F.col("text")) >= THRESHOLD)


def exact_copies(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Keep the document with the smallest id of each text."""
    return without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Keep one document of each group that near-duplicate links connect."""
    return one_of_each_family(docs)


def benchmark_free(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_items(docs, read_table(spark, corpus, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Where each piece of each remaining document stands in sequences of 1024 tokens."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality classifier", good_quality), ("exact dedup", exact_copies), ("n-gram Jaccard join", near_copies),
          ("benchmark decontamination", benchmark_free), ("packing", sequences)]


def run(spark: SparkSession, corpus: str) -> DataFrame:
    """Apply all stages to `documents`, one after the other; the result is that of the last."""
    docs = read_table(spark, corpus, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, corpus), name.replace(" ", "-"))
    return docs
