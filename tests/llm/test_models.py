import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakefold.llm import textbytes
from lakefold.llm.language_model import document_likelihood, language_scores, sample, seat
from lakefold.llm.quality import document_quality, fit_quality, text_statistics, train_quality
from lakefold.llm.textbytes import by_slices
from lakefold.llm.toxicity import document_toxicity, toxic_features, train_toxicity
from lakefold.sources.lake import read_table
from tests.conftest import data_dir
from tests.llm.odd_rows import ODD, documents


def _held_out(spark, job, label):
    scored = job(spark, data_dir("sf0.1")).join(read_table(spark, data_dir("sf0.1"), "labels"), "doc_id")
    rows = scored.where("held_out").select("score", "predicted", F.col(label).alias("label")).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    share = lambda label: np.mean([r.predicted for r in rows if r.label == label])
    return share(1), share(0)


def test_quality_on_held_out_documents(spark):
    good, bad = _held_out(spark, document_quality, "quality")
    assert good > 0.98 and bad < 0.05


def test_toxicity_on_held_out_documents(spark):
    toxic, clean = _held_out(spark, document_toxicity, "toxic")
    assert toxic > 0.7 and clean < 0.01


@pytest.mark.parametrize("labels", [[], [1], [0], [None, 7]])
def test_models_with_few_labels_score_every_text(spark, labels):
    docs = documents(spark)
    labelled = spark.createDataFrame([(t, v) for v in labels for _, t in ODD], "text string, y int")
    quality = docs.select(train_quality(labelled, label="y").column(F.col("text")).alias("score"))
    toxic = train_toxicity(labelled, label="y").scored(docs.select("doc_id", "text"))
    for scores in (quality, toxic):
        rows = scores.collect()
        assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)


def test_toxic_features_of_made_up_insults():
    rows = toxic_features(pa.array(["you are an idiot", "you are an 1d1ot", "a kind word", None]), np.zeros(0, np.uint64))
    insults, hidden, near = rows[:, 0], rows[:, 5], rows[:, 7]
    assert insults.tolist() == [1, 0, 0, 0] and hidden.tolist() == [0, 1, 0, 0] and near.tolist() == [1, 0, 0, 0]


def test_predictions_sum_to_one_and_follow_counts(spark):
    # After "a" (97) mostly "b" came, after "d" mostly "x", and "e" never came.
    came = {(97, 98): 90, (97, 99): 2, (100, 98): 5, (100, 120): 50}
    keys = [(context, byte) for context in (97, 100, 101) for byte in range(256)]
    chance, _, _ = sample(np.array([c << 8 | b for c, b in keys]), np.array([came.get(k, 0) for k in keys], float),
                          range(1, -1, -1), (np.arange(256), np.full(256, 1 / 256)))
    table = chance.reshape(3, 256)
    assert np.allclose(table.sum(axis=1), 1, atol=1e-4) and table[0, 98] > 0.8 > table[2, 98] > table[2, 97]
    # Made-up texts; those with an id are scored, the others learned from.
    texts = [(None, t) for t, n in (("ab", 90), ("ac", 2), ("x", 50), (None, 200)) for _ in range(n)]
    docs = spark.createDataFrame([*texts, (1, "ab"), (2, "ax"), (3, None)], "doc_id int, text string")
    score = {r.doc_id: r.score for r in language_scores(docs, F.col("doc_id").isNotNull()).collect()}
    assert score[3] > score[1] > score[2]


def test_contexts_are_learned_however_large_the_corpus(spark):
    # Made-up texts: 3 MB in which "w" is common and "k" is not, and 30 times a "k" after letters found nowhere else.
    common = spark.range(30).select(F.lit(None).cast("int").alias("doc_id"),
                                    F.repeat(F.lit("now we know how low wind blew "), 3400).alias("text"))
    rare = spark.createDataFrame([(None, "zqxjvk")] * 30 + [(1, "zqxjvk"), (2, "zqxjvw")], common.schema)
    scores = language_scores(common.unionByName(rare), F.col("doc_id").isNotNull()).where("doc_id is not null")
    score = {r.doc_id: r.score for r in scores.collect()}
    assert score[1] > score[2] + 1


def test_joined_predictions_equal_those_sent_to_every_task(spark, monkeypatch):
    docs, held = documents(spark), F.coalesce(F.col("doc_id") > 8, F.lit(False))
    sent = sorted(r.score for r in language_scores(docs, held).collect())
    monkeypatch.setattr("lakefold.llm.language_model.FREQUENT", 50)
    assert np.allclose(sent, sorted(r.score for r in language_scores(docs, held).collect()), rtol=1e-5)


def test_language_scores_of_odd_rows(spark):
    held = F.coalesce(F.col("doc_id") > 8, F.lit(False))
    got = language_scores(documents(spark), held).collect()
    low = lambda t: [w for w in "".join(c.lower() if c.isascii() else c for c in t or "").split()] + [None]
    seen = Counter(w for i, t in ODD if i is None or i <= 8 for w in low(t))
    total = sum(seen.values())
    want = Counter((i, len(low(t)), sum(w in seen for w in low(t)), total, round(sum(
        np.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in low(t)), 4)) for i, t in ODD)
    assert Counter((*r[:4], round(r.base_score, 4)) for r in got) == want and all(r.score < 0 for r in got)
    assert language_scores(documents(spark).limit(0), held).count() == 0
    assert language_scores(documents(spark), F.lit(True)).count() == len(ODD)


def test_unseen_documents_are_likelier_than_by_single_words(spark):
    rows = document_likelihood(spark, data_dir("sf0.1")).where("held_out").select("doc_id", "score", "base_score").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 1 for r in rows)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def _plain_statistics(text):
    text = text or ""
    ws = [w for w in "".join(c.lower() if c.isascii() else c for c in text).replace("\x0b", " ").split()]
    n, size = len(ws), len(text.encode())
    among = lambda signs: sum(text.count(c) for c in signs)
    rates = [among("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), among("0123456789"), among(".,;:"), among("#$%&*+/<=>@[]\\^_{|}~"),
             among("!?"), among("\n"), n - len(set(ws)), sum(a == b for a, b in zip(ws, ws[1:]))]
    return [np.log1p(n), np.log((size + 1) / (n + 1)), *(np.log(0.01 + r / (n + 1)) for r in rates)]


def test_text_statistics_equal_plain_counts(monkeypatch):
    texts = [t for _, t in ODD] + ["Buy NOW!! now now, 100% <b>free</b>\nfree free"]
    want = np.array([_plain_statistics(t) for t in texts])
    assert np.allclose(by_slices(pa.array(texts), text_statistics), want)
    # Slices of a single text each give the same rows.
    monkeypatch.setattr(textbytes.slices, "__defaults__", (1,))
    assert np.allclose(by_slices(pa.array(texts), text_statistics), want)


def test_quality_difference_equals_gaussian_log_densities(spark):
    noise = np.random.default_rng(3)
    table = {y: noise.normal(y, 1 + y, (400, 10)) @ noise.normal(0, 1, (10, 10)) for y in (0, 1)}
    rows = [(x.tolist(), y) for y in (0, 1) for x in table[y]]
    model = fit_quality(spark.createDataFrame(rows, "x array<double>, y int"))
    every = np.concatenate([table[0], table[1]])
    common = sum(len(t) * np.cov(t.T, bias=True) for t in table.values()) / len(every)
    scale = every.std(axis=0)
    density = []
    for y in (0, 1):
        spread = (0.9 * np.cov(table[y].T, bias=True) + 0.1 * common) / np.outer(scale, scale)
        spread = 0.98 * spread + 0.02 * np.trace(spread) / 10 * np.eye(10)
        off = (every - table[y].mean(axis=0)) / scale
        density.append(-0.5 * np.einsum("ij,jk,ik->i", off, np.linalg.inv(spread), off) - 0.5 * np.linalg.slogdet(spread)[1])
    assert np.allclose(model.difference(every), density[1] - density[0], atol=1e-6)


def test_toxicity_keeps_the_callers_columns(spark):
    labelled = spark.createDataFrame([(t, i % 2) for i in range(60) for t in (f"idiot {i}" if i % 2 else f"kind {i}",)],
                                     "text string, toxic int")
    docs = spark.createDataFrame([(1, "an idiot", 5, 6, 7)], "doc_id int, text string, features int, raw int, probability int")
    row = train_toxicity(labelled).scored(docs).head()
    assert (row.doc_id, row.features, row.raw, row.probability) == (1, 5, 6, 7) and 0 <= row.score <= 1


def test_empty_tables_give_empty_scores(spark, scratch):
    for name in ("documents", "labels"):
        read_table(spark, data_dir("sf0.001"), name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert document_quality(spark, scratch).count() == document_toxicity(spark, scratch).count() == 0


def _table_distribution(customers, others, base, discount):
    """Mean and deviation of the number of tables, from all ways to seat the customers one after the other."""
    t = np.arange(1, customers + 1)
    ways = np.where(t == 1, 0, -np.inf)
    with np.errstate(divide="ignore"):
        for n in range(1, customers):
            ways = np.logaddexp(np.append(-np.inf, ways[:-1]), ways + np.log(np.maximum(n - discount * t, 0)))
    weight = ways + np.append(0, np.cumsum(np.log((others + discount * t[:-1]) * base)))
    chance = np.exp(weight - weight.max())
    mean = (chance * t).sum() / chance.sum()
    return mean, np.sqrt((chance * (t - mean) ** 2).sum() / chance.sum())


@pytest.mark.parametrize("customers", [2, 10, 50, 300])
@pytest.mark.parametrize("others, base, discount", [(17, 0.1, 0.8), (17, 0.3, 0.8), (5, 0.05, 0.8), (1, 0.5, 0.5),
                                                    (100, 0.9, 0.7), (2000, 0.01, 0.8), (200, 0.3, 0.5)])
def test_tables_follow_their_exact_distribution(customers, others, base, discount):
    n = 20000
    draw = textbytes.mixed(np.arange(1, n + 1, dtype=np.uint64))
    tables = seat(np.full(n, customers), np.full(n, float(others)), np.full(n, base), discount, draw)
    mean, deviation = _table_distribution(customers, others, base, discount)
    assert abs(tables.mean() - mean) < 0.02 * mean and abs(tables.std() - deviation) < 0.05 * deviation + 0.01


def test_language_scores_do_not_depend_on_partitions(spark):
    docs = read_table(spark, data_dir("sf0.001"), "documents")
    scores = lambda parts: np.array([r.score for r in language_scores(docs.repartition(parts), F.lit(False)).orderBy("doc_id").collect()])
    assert np.allclose(scores(1), scores(7), rtol=1e-6)
