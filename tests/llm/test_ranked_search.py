import numpy as np
import pytest
from pyspark.sql import functions as F

from lakefold.llm import lexical_search, vector_blocks, vector_search
from lakefold.llm.hard_negatives import EMBEDDING_NEGATIVES_SQL, embedding_negatives, fill_windows, mine_negatives
from lakefold.llm.lexical_search import BENCHMARK_SOURCES_SQL, benchmark_sources, search
from lakefold.llm.vector_search import (
    EMBEDDING_NEIGHBOURS_SQL, cover_tree, embedding_neighbours, highest_products, nearest,
)
from tests.conftest import data_dir
from tests.llm.odd_rows import ODD, documents
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(benchmark_sources, BENCHMARK_SOURCES_SQL), (embedding_neighbours, EMBEDDING_NEIGHBOURS_SQL),
                                      (embedding_negatives, EMBEDDING_NEGATIVES_SQL)])
def test_results_equal_those_of_scoring_all_pairs(spark, sf, job, sql):
    assert assert_same_rows(job(spark, data_dir(sf)), data_dir(sf), sql)


def test_lexical_search_in_many_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 2000)
    parts = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").repartition(7)
    queries = spark.read.parquet(data_dir("sf0.01") + "/benchmark.parquet")
    got = search(parts, queries)
    assert assert_same_rows(got, data_dir("sf0.01"), BENCHMARK_SOURCES_SQL)


def test_intervals_are_split_down_to_single_documents(monkeypatch):
    noise = np.random.default_rng(5)
    monkeypatch.setattr(lexical_search, "LEAF", 3)
    each = [np.flatnonzero(noise.random(300) < share) for share in (0.9, 0.3, 0.02, 0.5)]
    row = {"doc_id": noise.permutation(300), "length": np.full(300, 10), "term": np.array([2, 3, 5, 8]),
           "first": np.cumsum([0, *map(len, each)]), "doc": np.concatenate(each)}
    row["times"] = noise.integers(1, 4, len(row["doc"]))
    weight = np.arange(10) * 100
    block = lexical_search.open_block(row, weight, 300, 3000)
    asked, empty = np.array([1, 3, 5, 8]), np.zeros(0, np.int64)
    score = np.zeros(300, np.int64)
    for i in (1, 2, 3):
        np.add.at(score, block.doc[block.first[i]:block.first[i + 1]], block.impact[block.first[i]:block.first[i + 1]])
    want = sorted((-s, d) for s, d in zip(score.tolist(), row["doc_id"].tolist()) if s)[:7]
    got = lexical_search.search_block(block, asked, (empty, empty), 7)
    assert [(-s, d) for s, d in zip(*(g.tolist() for g in got))] == want


def test_lexical_search_of_odd_rows(spark):
    queries = spark.createDataFrame([(1, "FOX fox, wizards"), (1, "mill"), (2, None), (3, "日本"), (None, "x"), (4, "absent")],
                                    "item_id int, text string")
    got = {}
    for r in search(documents(spark), queries).orderBy("item_id", "rank").collect():
        got.setdefault(r.item_id, []).append(r.doc_id)
        assert r["rank"] == len(got[r.item_id]) and r.score > 0
    # Equal texts have equal scores: ascending ids, repeated rows each, and the null id last.
    assert got == {1: [3, 3, 5, 8, 9, None], 3: [10], None: [6, 7]}
    assert search(documents(spark, ODD[:0] or [(1, None)]), queries).count() == 0
    assert search(documents(spark).limit(0), queries).count() == search(documents(spark), queries.limit(0)).count() == 0


def _clusters(noise, n):
    """Points in tight clusters, some of them equal, and others far from everything."""
    near = noise.normal(0, 200, (5, 8))[noise.integers(0, 5, n)] + noise.normal(0, 3, (n, 8))
    near[: n // 3] = near[0]
    near[-n // 4:] = noise.normal(0, 300, (len(near[-n // 4:]), 8))
    return np.floor(near)


@pytest.mark.parametrize("seed", range(4))
def test_cover_trees_hold_all_points_and_find_the_best(seed):
    noise = np.random.default_rng(seed)
    rows, queries = _clusters(noise, 1500), _clusters(noise, 200)
    order, root = cover_tree(rows)
    assert sorted(order.tolist()) == list(range(1500)) and root.children
    waiting = [root]
    while waiting:
        node = waiting.pop()
        own = rows[order[node.low:node.high]]
        assert np.linalg.norm(own - node.centre, axis=1).max() <= node.radius + 1e-6
        if node.children:
            assert [c.low for c in node.children] == [node.low, *(c.high for c in node.children[:-1])]
            waiting += node.children
    ids, asked = noise.permutation(1500), np.arange(200)
    got = highest_products(queries, asked, rows, ids, 4)
    products = queries @ rows.T
    want = {(q, i, products[q, j]) for q in range(200)
            for j, i in sorted(((j, i) for j, i in enumerate(ids.tolist()) if i != q), key=lambda p: (-products[q, p[0]], p[1]))[:4]}
    assert set(zip(*(g.tolist() for g in got))) == want


@pytest.mark.parametrize("seed", range(4))
def test_windows_are_filled_with_their_highest_scores(seed):
    noise = np.random.default_rng(seed)
    side = lambda n, ids: {"x": _clusters(noise, n), "id": ids, "label": noise.integers(0, 3, n)}
    anchors, rows = side(40, np.arange(40)), side(900, noise.permutation(900))
    products = (anchors["x"] @ rows["x"].T).astype(int)
    anchor = noise.integers(0, 40, 120)
    high = np.array([products[a].max() for a in anchor]) * noise.integers(1, 10, 120) // 10
    windows = {"anchor": anchor, "low": high // 2, "high": high}
    got = set(zip(*(g.tolist() for g in fill_windows(anchors, rows, windows, 3, False))))
    want = set()
    for w, a in enumerate(anchor):
        fits = [(-products[a, j], int(rows["id"][j])) for j in range(900)
                if rows["label"][j] != anchors["label"][a] and rows["id"][j] != a and high[w] // 2 <= products[a, j] <= high[w]]
        want |= {(w, i, -s) for s, i in sorted(fits)[:3]}
    assert got == want


#: (vec_id, embedding, label): nulls, a component that isn't finite, ties, a repeated row, a short and an empty vector.
VECTORS = [
    (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [0.8, 0.5], 2), (4, [0.8], 2),
    (5, None, 1), (6, [1.0, None], 1), (7, [1.0, float("nan")], 2), (8, [float("inf"), 0.0], 2), (None, [1.0, 1.0], 2),
    (9, [], 2), (10, [-1.0, 0.0], 1), (11, [0.7, 0.0], None),
]


def _vectors(spark, rows=VECTORS):
    return spark.createDataFrame([(*r, 0, "x") for r in rows],
                                 "vec_id int, embedding array<float>, label int, id int, rank string")


def test_vector_search_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 2)
    got = nearest(_vectors(spark), F.col("vec_id") == 0, 6).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 65536), (2, 65536), (2, 65536), (3, 52224), (4, 52224), (11, 45824)]
    assert nearest(_vectors(spark), F.lit(None).cast("boolean")).count() == 0
    assert nearest(_vectors(spark).limit(0), F.lit(True)).count() == 0


def test_hard_negatives_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 2)
    got = mine_negatives(_vectors(spark), F.col("vec_id") == 0, F.col("label"), positives=2).collect()
    assert {tuple(r)[:4] for r in got} == {(0, 1, 1, 3), (0, 1, 2, 4), (0, 2, 1, 3), (0, 2, 2, 4)}
    assert mine_negatives(_vectors(spark).limit(0), F.lit(True), F.col("label")).count() == 0
