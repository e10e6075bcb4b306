import corpus_pipeline
from lakefold.sinks.staging import stage
from lakefold.sources.lake import read_table
from tests.conftest import data_dir
from tests.llm.odd_rows import ODD, PROSE


def test_stages_on_odd_rows(spark, scratch):
    leaked = " ".join(f"question{i}" for i in range(12))
    rows = [*ODD, (20, f"{' '.join(f'own{i}' for i in range(30))} {leaked} and the rest"), (21, "clean text " + PROSE[::-1])]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, _key int, row string")
    spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stays = {}
    for name, function in corpus_pipeline.STAGES[1:4]:
        docs = stage(function(spark, docs, scratch), "test-stage")
        assert docs.columns == ["doc_id", "text", "_key", "row"]
        stays[name] = sorted((r.doc_id is None, r.doc_id or 0) for r in docs.collect())
    ids = {name: [i for missing, i in found if not missing] for name, found in stays.items()}
    assert set(ids["n-gram Jaccard join"]) <= set(ids["exact dedup"])
    # Of the copies and near copies of one text (3, 5, 8, 9 and a row without an id) the smallest id stays, once.
    assert ids["n-gram Jaccard join"].count(3) == 1 and not {5, 8, 9} & set(ids["n-gram Jaccard join"])
    assert set(ids["n-gram Jaccard join"]) - set(ids["benchmark decontamination"]) == {20}
    assert {10, 11, 12, 21} <= set(ids["benchmark decontamination"])


def test_all_stages_give_sequences_of_what_is_left(spark):
    corpus = data_dir("sf0.001")
    pieces = corpus_pipeline.run(spark, corpus)
    known = read_table(spark, corpus, "documents").select("doc_id")
    assert pieces.count() and pieces.join(known, "doc_id", "left_anti").count() == 0
