import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lakefold.llm.decontaminate import contained_items, without_items
from lakefold.llm.ngram_join import near_duplicates, one_of_each_family, trie_links
from lakefold.llm.secret_index import RULES, secret_spans, trigram_query
from tests.llm.odd_rows import ODD, PROSE, documents


def test_trigram_queries():
    queries = {r.kind: trigram_query(r.pattern) for r in RULES}
    assert queries["hex"] == []  # nothing is sure to occur, so the rule is searched for everywhere
    assert queries["access"] == [[frozenset({"aki", "kia"})]]
    assert frozenset({"tok", "oke", "ken"}) in queries["assign"][0]


def test_secrets_equal_a_plain_search(spark):
    # Made-up credentials for the test.
    texts = ['TOKEN = "abc123xyz" and secret: token: hidden99', "password=short passwd='longenough'", "é𝒳 api_key:ABCDEF1",
             "AKIA" + "Q7" * 9, "AKIAshort", "deadbeef" * 4 + " " + "cafe" * 3, "token token=secret=abcdef",
             "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1" * 18]
    rows = ODD + [(100 + i, t) for i, t in enumerate(texts)] + [(100, texts[0])]
    got = secret_spans(documents(spark, rows)).collect()
    want = Counter()
    for i, text in rows:
        spans = sorted((m.start(), k, m.end()) for k, r in enumerate(RULES) for m in re.finditer(r.pattern, text or "")
                       if len(m.group(r.group)) >= r.least)
        want[i, tuple(spans)] += 1
    assert Counter((r.doc_id, tuple(tuple(s) for s in r.spans)) for r in got) == want
    assert sum(len(k[1]) * n for k, n in want.items()) >= 10


def _similar(a, b, percent=80):
    return 100 * len(a & b) >= percent * len(a | b)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=14), st.sampled_from([50, 80, 100]))
def test_trie_joins_what_brute_force_joins(sets, percent):
    def parts(links):
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == y) for y in label}

    arrays = [np.array(sorted(s), np.uint64) for s in sets]
    links = trie_links(arrays, percent)
    assert all(_similar(sets[a], sets[b], percent) for a, b in links)
    assert parts(links) == parts([(a, b) for a in range(len(sets)) for b in range(a) if _similar(sets[a], sets[b], percent)])


def test_near_duplicates_equal_brute_force(spark):
    base = [f"w{i}" for i in range(60)]
    edited = [(200 + k, " ".join(base[:k * 7] + ["changed"] + base[k * 7 + 1:])) for k in range(8)]
    rows = ODD + edited + [(300 + k, " ".join([f"own{k}_{i}" for i in range(40)] + base[:20])) for k in range(20)]
    grams = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if grams[a] and grams[b] and _similar(grams[a], grams[b]):
                label = [label[b] if x == label[a] else x for x in label]
    least = {x: min((i for (i, _), y in zip(rows, label) if x == y and i is not None), default=None) for x in label}
    want = Counter((i, len(g), least[x]) for (i, _), g, x in zip(rows, grams, label))
    assert Counter(tuple(r) for r in near_duplicates(documents(spark, rows)).collect()) == want
    kept = one_of_each_family(documents(spark, rows))
    assert {r.doc_id for r in kept.collect()} == {x for x in least.values()} | {1, 2, 4}
    assert near_duplicates(documents(spark).limit(0)).count() == 0


def test_one_row_of_each_family_stays(spark):
    other = PROSE + " and more"
    families = [[(None, PROSE), (None, other)], [(20, "a " + PROSE[::-1]), (20, "a " + PROSE[::-1] + " end")],
                [(30, PROSE.upper()[::3])] * 3]
    for rows in families:
        docs = documents(spark, rows)
        kept = one_of_each_family(docs)
        assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [rows[0][0]]


def test_benchmark_items_in_long_documents(spark):
    items = [(1, PROSE), (2, "five words are just enough"), (3, "two words"), (4, None), (5, ""), (None, "a b c d e f g"),
             (6, " ".join(f"t{i}" for i in range(200)))]
    filler = " ".join(f"filler{i}" for i in range(3000))
    rows = ODD + [(50, f"{filler} {PROSE.upper()}! {filler}"), (51, filler + " five words, are just enough."),
                  (52, filler), (53, " ".join(PROSE.split()[:12])), (54, items[-1][1] + " " + filler)]
    benchmark = spark.createDataFrame([(*x, "y") for x in items], "item_id long, text string, doc_id string")
    got = {(r.doc_id, r.item_id) for r in contained_items(documents(spark, rows), benchmark).collect()}
    assert got == {(i, 1) for i in (5, 3, None, 8, 9, 50)} | {(51, 2), (54, 6)}
    kept = without_items(documents(spark, rows), benchmark)
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in rows} - {5, 3, 8, 9, 50, 51, 54}
    assert contained_items(documents(spark), benchmark.limit(0)).count() == 0
    assert contained_items(documents(spark).limit(0), benchmark).count() == 0


def test_short_benchmark_items_in_longer_documents(spark):
    items = [(1, "Forty-two"), (2, "Paris"), (3, "forty two"), (4, "the river Seine flows")]
    rows = [(1, "the answer to everything is forty two, they say"), (2, "two and forty are other words in this text"),
            (3, "PARIS"), (4, "in paris the river Seine flows west"), (5, "the river Seine"), (6, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.containment) for r in contained_items(documents(spark, rows), benchmark).collect())
    assert got == [(1, 1, 1), (1, 3, 1), (3, 2, 1), (4, 2, 1), (4, 4, 1)]


def test_spans_of_a_text_with_very_many_matches(spark):
    # Made-up tokens for the test, more than are walked through at once.
    text = " ".join(f"é{i} token={'x' * (i % 9)}{i:04}" for i in range(3000))
    got = secret_spans(spark.createDataFrame([(1, text)], "doc_id int, text string")).head().spans
    rule = RULES[0]
    want = [(m.start(), 0, m.end()) for m in re.finditer(rule.pattern, text) if len(m.group(rule.group)) >= rule.least]
    assert [tuple(s) for s in got if s.kind == 0] == want and len(want) > 1000


def test_one_row_stays_of_repeated_rows_whatever_further_columns_are_called(spark):
    rows = [(1, PROSE, 7, "a"), (1, PROSE, 7, "a"), (2, PROSE + " and", 8, "b"), (3, "other words here", 9, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key int, row string")
    assert sorted(tuple(r) for r in one_of_each_family(docs).collect()) == [rows[0], rows[3]]
