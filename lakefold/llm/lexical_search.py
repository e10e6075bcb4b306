"""The best documents for each of many word queries, by best-first search over intervals of documents.

Documents are dealt to blocks, each with a posting list for every term of the queries. A sparse table over the posting
lists tells the greatest impact of a term within any interval of a block in constant time; the sum over a query's terms
bounds the score of every document there. The search takes the interval with the greatest bound first, splits it at the
document with the greatest impact, and ends when no interval can hold a better document than those found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefold.llm.textbytes import MARKS, slices, words
from lakefold.sinks.staging import stage
from lakefold.sources.lake import read_table

#: Bytes of queries that are searched for at once; more queries take several passes.
QUERY_BYTES = 4 << 20
#: A block is complete with this many documents or postings, which bounds what a task holds of the index.
BLOCK_DOCUMENTS, BLOCK_POSTINGS = 1 << 14, 1 << 18
#: Intervals with at most this many postings of a query are scored document by document; so many are taken at once.
LEAF, WAVE = 2048, 8
#: Stands for a null id, which comes last among equal scores.
NO_ID = np.iinfo(np.int64).max

BLOCK_SCHEMA = ("documents long, words long, doc_id array<long>, length array<long>, term array<int>, first array<int>, "
                "doc array<int>, times array<int>")


class Block(NamedTuple):
    """Posting list i, of term `term[i]`, is `first[i]:first[i + 1]` of `doc` (ascending) and `impact`. Documents are
    numbered by length. `best[j, p]` is the posting of the greatest impact among the 2^j from p on."""

    doc_id: np.ndarray
    term: np.ndarray
    first: np.ndarray
    doc: np.ndarray
    impact: np.ndarray
    best: np.ndarray


def _block_row(parts: list[tuple]) -> pa.RecordBatch:
    """One row of the index from (ids, lengths, terms, documents, occurrences) of several slices of texts."""
    starts = np.cumsum([0, *(len(p[0]) for p in parts)])
    ids, length = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    term, times = (np.concatenate([p[i] for p in parts]) for i in (2, 4))
    doc = np.concatenate([p[3] + s for p, s in zip(parts, starts)])
    held = np.unique(doc)
    order = held[np.argsort(length[held], kind="stable")]
    place = np.zeros(len(ids), np.int64)
    place[order] = np.arange(len(order))
    doc = place[doc]
    by_term = np.lexsort((doc, term))
    own, first = np.unique(term[by_term], return_index=True)
    columns = {"documents": [int((length > 0).sum())], "words": [int(length.sum())], "doc_id": [ids[order]],
               "length": [length[order]], "term": [own], "first": [np.append(first, len(term))],
               "doc": [doc[by_term]], "times": [times[by_term]]}
    kinds = {"documents": pa.int64(), "words": pa.int64(), "doc_id": pa.list_(pa.int64()), "length": pa.list_(pa.int64())}
    return pa.record_batch({c: pa.array(v, kinds.get(c, pa.list_(pa.int32()))) for c, v in columns.items()})


def _index(terms):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, parts, documents, postings = terms.value, [], 0, 0
        for batch in (part for whole in batches for part in slices(whole, "text")):
            found = words(batch["text"], MARKS)
            length = np.diff(found.first)
            near = np.minimum(np.searchsorted(known, found.hashes), len(known) - 1)
            hit = np.flatnonzero(known[near] == found.hashes)
            text = np.searchsorted(found.first, hit, side="right") - 1
            pair, times = np.unique(near[hit] * len(length) + text, return_counts=True)
            ids = batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False)
            parts.append((ids, length, pair // max(len(length), 1), pair % max(len(length), 1), times))
            documents, postings = documents + len(length), postings + len(pair)
            if documents >= BLOCK_DOCUMENTS or postings >= BLOCK_POSTINGS:
                yield _block_row(parts)
                parts, documents, postings = [], 0, 0
        if parts:
            yield _block_row(parts)
    return run


def _sparse_table(impact: np.ndarray, longest: int) -> np.ndarray:
    """For each power of two up to `longest`, where the greatest impact stands among so many postings from each on."""
    best = np.zeros((max(longest, 1).bit_length(), len(impact)), np.int32)
    best[0] = np.arange(len(impact))
    for j in range(1, len(best)):
        half, whole = 1 << (j - 1), len(impact) - (1 << j) + 1
        left, right = best[j - 1, :whole], best[j - 1, half:half + whole]
        best[j, :whole] = np.where(impact[right] > impact[left], right, left)
    return best


def open_block(row: dict, weight: np.ndarray, documents: int, total_words: int) -> Block:
    """The block of one row of the index, with the impact of each posting from the statistics of all documents."""
    size = 50 + 50 * row["length"] * documents // total_words
    first, times = row["first"].astype(np.int64), row["times"].astype(np.int64)
    each = np.diff(first)
    impact = np.repeat(weight[row["term"]], each) * (10 ** 9 * times // (1000 * times + 20 * size[row["doc"]]))
    return Block(row["doc_id"], row["term"], first, row["doc"], impact, _sparse_table(impact, int(each.max(initial=0))))


def _bounds(block: Block, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For intervals (rows) and terms (columns), given as stretches of postings: the sum of the greatest impacts, and the
    document with the greatest of all."""
    span = high - low
    level = np.frexp(np.maximum(span, 1).astype(float))[1] - 1
    last = len(block.impact) - 1
    left, right = block.best[level, np.minimum(low, last)], block.best[level, np.maximum(high - (1 << level), 0)]
    value = np.where(span > 0, np.maximum(block.impact[left], block.impact[right]), 0)
    peak = value.argmax(axis=1)
    each = np.arange(len(low))
    left, right = left[each, peak], right[each, peak]
    return value.sum(axis=1), block.doc[np.where(block.impact[right] > block.impact[left], right, left)]


def _better(score: np.ndarray, ids: np.ndarray, top: tuple, most: int) -> tuple[np.ndarray, np.ndarray]:
    score, ids = np.concatenate([top[0], score]), np.concatenate([top[1], ids])
    order = np.lexsort((ids, -score))[:most]
    return score[order], ids[order]


def search_block(block: Block, terms: np.ndarray, top: tuple, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The `most` best of the block's documents and those in `top` (scores and ids) for the query with these terms."""
    place = np.flatnonzero(np.isin(block.term, terms))
    if not len(place):
        return top
    waiting, turn = [], 0

    def wait(low: np.ndarray, high: np.ndarray) -> None:
        nonlocal turn
        for bound, split, a, b in zip(*_bounds(block, low, high), low, high):
            if bound > 0:
                heappush(waiting, (-int(bound), turn, int(split), a, b))
                turn += 1

    wait(block.first[place][None], block.first[place + 1][None])
    while waiting:
        least = top[0][-1] if len(top[0]) == most else 1
        wave = []
        while waiting and len(wave) < WAVE and -waiting[0][0] >= least:
            wave.append(heappop(waiting))
        if not wave:
            break
        split, low, high = (np.array(c) for c in list(zip(*wave))[2:])
        small = (high - low).sum(axis=1) <= LEAF
        # Score all documents of small intervals, and of the others the one they are split at.
        begin, end = low[~small], high[~small]
        middle, after = (_first_from(block, place, begin, end, split[~small] + i) for i in (0, 1))
        wait(np.concatenate([begin, after]), np.concatenate([middle, end]))
        a, b = (np.concatenate([x.ravel(), y.ravel()]) for x, y in ((low[small], middle), (high[small], after)))
        span = b - a
        posting = np.repeat(a - np.cumsum(span) + span, span) + np.arange(span.sum())
        score = np.bincount(block.doc[posting], block.impact[posting], len(block.doc_id)).astype(np.int64)
        good = np.flatnonzero(score >= least)
        top = _better(score[good], block.doc_id[good], top, most)
    return top


def _first_from(block: Block, place: np.ndarray, low: np.ndarray, high: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each interval (row) and term (column), its first posting of document `doc` or a later one."""
    out = np.empty_like(low)
    for t in range(len(place)):
        start = block.first[place[t]]
        out[:, t] = start + np.searchsorted(block.doc[start:block.first[place[t] + 1]], doc)
    return np.clip(out, low, high)


def _search(queries, most: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weight, documents, total_words = queries.value
        empty = np.zeros(0, np.int64)
        tops = [(empty, empty)] * len(terms)
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch[c][i].values.to_numpy() for c in ("doc_id", "length", "term", "first", "doc", "times")}
                if len(row["doc"]):
                    block = open_block(row, weight, documents, total_words)
                    tops = [search_block(block, own, top, most) for own, top in zip(terms, tops)]
        score, ids = (np.concatenate([t[i] for t in tops]) if tops else empty for i in (0, 1))
        query = np.repeat(np.arange(len(tops)), [len(t[0]) for t in tops])
        yield pa.record_batch({"query": pa.array(query, pa.int32()), "doc_id": pa.array(ids, mask=ids == NO_ID),
                               "score": pa.array(score)})
    return run


def _best_of_pass(rows: DataFrame, queries: list[tuple], most: int) -> DataFrame:
    """`query, doc_id, score` of the best documents of each task for queries given as (id, hashes of terms)."""
    spark = rows.sparkSession
    known = np.unique(np.concatenate([t for _, t in queries]))
    index = stage(rows.mapInArrow(_index(spark.sparkContext.broadcast(known)), BLOCK_SCHEMA), "postings")
    documents, total_words = index.agg(F.sum("documents"), F.sum("words")).head()
    # Queries bound the number of terms, and so of these counts.
    lists = F.arrays_zip("term", F.slice("first", 1, F.size("term")).alias("first"),
                         F.slice("first", 2, F.size("term")).alias("next"))
    held = (index.select(F.explode(lists).alias("t")).groupBy("t.term")
            .agg(F.sum(F.col("t.next") - F.col("t.first"))).collect())
    weight = np.zeros(len(known), np.int64)
    for term, n in held:
        weight[term] = np.floor(1000 * np.log((2 * documents + 2) / (2 * n + 1)))
    asked = [np.searchsorted(known, t) for _, t in queries], weight, documents or 0, total_words or 1
    return index.mapInArrow(_search(spark.sparkContext.broadcast(asked), most), "query int, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, most: int = 50, doc_id: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """`<query_id>, rank, doc_id, score`: the `most` best documents for each query (all with a score above 0, if fewer).

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower case. A term counts the more, the fewer
    documents have it, the oftener it occurs and the shorter the document is; scores are whole numbers. Equal scores are
    ranked by ascending id (a whole number), null ids last. Queries with the same id are one query with the terms of all.
    Null texts have no terms; repeated rows are documents of their own; an empty table on either side gives no rows. Other
    columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text"))
    kind = dict(asked.dtypes)["id"]
    passes = -(-(asked.agg(F.sum(F.octet_length("text") + 16)).head()[0] or 0) // QUERY_BYTES)
    found = spark.createDataFrame([], f"id {kind}, doc_id long, score long")
    for p in range(passes):
        here = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == p).collect()
        terms: dict = {}
        for row, (a, b), hashes in _query_words(here):
            terms.setdefault(row["id"], []).append(hashes[a:b])
        distinct = [(i, np.unique(np.concatenate(t))) for i, t in terms.items()]
        if not sum(len(t) for _, t in distinct):
            continue
        names = spark.createDataFrame([(q, i) for q, (i, _) in enumerate(distinct)], f"query int, id {kind}")
        found = found.unionByName(_best_of_pass(rows, distinct, most).join(F.broadcast(names), "query").drop("query"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return (found.withColumn("rank", rank).where(F.col("rank") <= most)
            .select(F.col("id").alias(query_id), "rank", "doc_id", "score"))


def _query_words(rows: list) -> Iterator[tuple]:
    found = words(pa.array([r["text"] for r in rows], pa.large_string()), MARKS)
    return ((row, (a, b), found.hashes) for row, a, b in zip(rows, found.first, found.first[1:]))


def benchmark_sources(spark: SparkSession, corpus: str) -> DataFrame:
    """The 50 documents most like each benchmark item, from which it may have been taken."""
    return search(read_table(spark, corpus, "documents"), read_table(spark, corpus, "benchmark"))


#: The same as SQL over `documents` and `benchmark`, by scoring every document for every item.
BENCHMARK_SOURCES_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents),
asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
lengths AS (SELECT doc_id, count(*) AS n FROM terms GROUP BY doc_id),
total AS (SELECT count(*)::BIGINT AS docs, sum(n)::BIGINT AS words FROM lengths),
found AS (SELECT doc_id, term, count(*) AS tf FROM terms WHERE term IN (SELECT term FROM asked) GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)::DOUBLE))::BIGINT AS w
    FROM found, total GROUP BY term, docs),
impacts AS (
    SELECT doc_id, term,
           w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // words))) AS impact
    FROM found JOIN weights USING (term) JOIN lengths USING (doc_id), total),
scores AS (SELECT item_id, doc_id, sum(impact)::BIGINT AS score FROM asked JOIN impacts USING (term) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50
"""
