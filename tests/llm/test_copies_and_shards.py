import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lakefold.llm import numbering
from lakefold.llm.balanced_shards import admitted, balanced_shards, document_shards
from lakefold.llm.exact_dedup import DOCUMENT_COPIES_SQL, document_copies, exact_duplicates, without_copies
from tests.conftest import data_dir
from tests.llm.odd_rows import ODD, documents
from tests.oracle import assert_same_rows


def test_copies_equal_sql(spark):
    assert_same_rows(document_copies(spark, data_dir("sf0.001")), data_dir("sf0.001"), DOCUMENT_COPIES_SQL)


def test_copies_of_odd_rows(spark):
    # 40 more copies make the text one that is dealt to several ranges.
    rows = ODD + [(100 + i, ODD[0][1]) for i in range(40)]
    got = exact_duplicates(documents(spark, rows)).collect()
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = Counter((i, min((x for x in ids if x is not None), default=None), len(ids))
                   for ids in groups.values() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter({r.text_sha256: 1 for r in got})


def test_copies_leave_all_columns(spark):
    docs = documents(spark)
    assert without_copies(docs).columns == docs.columns
    assert without_copies(docs.limit(0)).count() == 0


def _laws_hold(rows, shards):
    sizes = Counter(r.shard for r in rows)
    counts = [sizes.get(s, 0) for s in range(shards)]
    assert max(counts) - min(counts) <= 1 and set(sizes) <= set(range(shards))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_even_and_keep_copies_together(spark):
    rows = document_shards(spark, data_dir("sf0.01")).collect()
    _laws_hold(rows, 40)
    groups = defaultdict(list)
    for r in rows:
        groups[r.text_crc32, r.size].append(r.shard)
    small = [g for g in groups.values() if 1 < len(g) <= 3]
    assert sum(len(set(g)) == 1 for g in small) >= 0.9 * len(small)


def test_a_group_larger_than_shards_is_spread(spark):
    rows = [(i, "same" if i % 3 == 0 else f"text {i}") for i in range(300)]
    got = balanced_shards(documents(spark, rows), 10).collect()
    _laws_hold(got, 10)
    assert len({r.shard for r in got if r.doc_id % 3 == 0}) <= 8


def test_full_shards_swap_rows():
    assert admitted({(0, 1): 5, (1, 2): 3, (2, 0): 4}, {0: 0, 1: 0, 2: 0}) == {(0, 1): 3, (1, 2): 3, (2, 0): 3}
    assert admitted({(0, 1): 5, (1, 2): 3}, {0: 0, 1: 0, 2: 2}) == {(0, 1): 2, (1, 2): 2}
    assert admitted({(0, 1): 5}, {0: 0, 1: -1}) == {}


def test_copies_stay_together_where_all_rows_have_some(spark):
    got = balanced_shards(documents(spark, [(i, f"text {i // 5}") for i in range(2000)]), 10).collect()
    _laws_hold(got, 10)
    groups = defaultdict(set)
    for r in got:
        groups[r.doc_id // 5].add(r.shard)
    assert sum(len(g) == 1 for g in groups.values()) >= 0.95 * len(groups)


def test_numbers_have_no_gaps_however_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(numbering, "BLOCK_ROWS", 5)
    rows = spark.range(2000).select((F.col("id") % 3).alias("key"), F.floor(F.col("id") / 2).alias("row"))
    numbers = defaultdict(list)
    for r in numbering.number_within(rows, ["key"], "row", "turn").collect():
        numbers[r.key].append(r.turn)
    assert all(sorted(n) == list(range(len(n))) for n in numbers.values()) and sum(map(len, numbers.values())) == 2000


def test_shards_of_odd_rows(spark):
    got = balanced_shards(documents(spark), 4).collect()
    _laws_hold(got, 4)
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in ODD)
    assert {(r.size, r.text_crc32) for r in got if r.doc_id in (1, 2)} == {(16, 0)}
    assert balanced_shards(documents(spark).limit(0), 4).count() == 0
