"""Benchmark items that occur inside documents, found by MinHash over windows as long as the items.

A short item in a long document shares few n-grams with it, so their sketches would hardly ever agree. Items are
therefore partitioned by size, and each partition is searched for in windows of about its size: wherever an item
stands, one window holds all of it and has a quarter of its own n-grams or more from it. A window and an item that
agree in any of their minima are a candidate, and the share of the item's n-grams that the document holds is then
counted exactly.

An item with fewer words than an n-gram is looked for as a run of just its own words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.llm.ngram_join import keyed
from lakefold.llm.textbytes import MARKS, Words, mixed, shingles, slices, words
from lakefold.sinks.staging import stage
from lakefold.sources.lake import read_table

#: Minima in a sketch. An item that is wholly inside a document is missed with a probability below 1e-10.
MINIMA = 128
SEEDS = mixed(np.arange(1, MINIMA + 1, dtype=np.uint64))
#: Bytes of items that are sent to every task at once. A larger benchmark is searched for in several passes.
ITEM_BYTES = 4 << 20


def sketch(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash of each stretch of `grams` that begins at one of `bounds`: a row of MINIMA values each."""
    return np.stack([np.minimum.reduceat(mixed(grams ^ s), bounds) for s in SEEDS], axis=1)


def item_words(texts: pa.Array) -> Words:
    """Words without regard to case and punctuation, which often change when a passage is copied."""
    return words(pc.utf8_lower(texts), MARKS)


def index_items(texts: list[str | None], width: int) -> dict:
    """The n-gram sets of benchmark items and their sketches by size, as plain arrays that can be broadcast.

    Class c of `classes` holds items of more than 2^(c-1), up to 2^c n-grams. `lowest` has the n-grams that are a
    minimum of some item: a window without any of them agrees with no item. `short` has, by number of words, the items
    with fewer than `width`: the hash of all their words, sorted, and the item of each.
    """
    found = item_words(pa.array(texts, pa.large_string()))
    grams, first = shingles(found, width)
    count = np.diff(found.first)
    short = {}
    for n in np.unique(count[(count > 0) & (count < width)]).tolist():
        members = np.flatnonzero(count == n)
        members = members[np.argsort(grams[first[members]], kind="stable")]
        short[n] = grams[first[members]], members
    sets = [np.unique(grams[a:b]) if n >= width else grams[:0] for a, b, n in zip(first, first[1:], count)]
    by_size: dict[int, list[int]] = {}
    for i, own in enumerate(sets):
        if len(own):
            by_size.setdefault(int(np.ceil(np.log2(len(own)))), []).append(i)
    classes, lowest = {}, [np.zeros(0, np.uint64)]
    for c, members in by_size.items():
        flat = np.concatenate([sets[i] for i in members])
        sketches = sketch(flat, np.cumsum([0, *(len(sets[i]) for i in members[:-1])]))
        classes[c] = np.array(members), sketches
        lowest += [flat[np.isin(mixed(flat ^ s), sketches[:, k])] for k, s in enumerate(SEEDS)]
    return {"sets": sets, "classes": classes, "lowest": np.unique(np.concatenate(lowest)), "short": short}


def short_items_inside(short: dict, found: Words) -> Iterator[tuple[int, int, float]]:
    """Texts that hold all words of a short item in a row, the item, and the share 1."""
    for n, (hashes, members) in short.items():
        grams, first = shingles(found, n)
        at = np.flatnonzero(np.isin(grams, hashes))
        text = np.searchsorted(first, at, side="right") - 1
        for t, gram in sorted(set(zip(text.tolist(), grams[at].tolist()))):
            low, high = (np.searchsorted(hashes, np.uint64(gram), side=side) for side in ("left", "right"))
            yield from ((t, i, 1.0) for i in members[low:high].tolist())


def items_inside(index: dict, grams: np.ndarray, least: float) -> Iterator[tuple[int, float]]:
    """Items of which the text with these n-grams holds at least the share `least`, and that share."""
    candidates: set[int] = set()
    for c, (members, sketches) in index["classes"].items():
        # A window is two steps long, and its minima are those of its two halves.
        halves = sketch(grams, np.arange(0, len(grams), 1 << c))
        windows = np.minimum(halves, np.concatenate([halves[1:], halves[-1:]]))
        for k in range(MINIMA):
            candidates.update(members[np.isin(sketches[:, k], windows[:, k])].tolist())
    held = np.unique(grams)
    for i in sorted(candidates):
        share = np.isin(index["sets"][i], held).mean()
        if share >= least:
            yield i, float(share)


def _search(items, width: int, least: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            own = item_words(batch["text"])
            found = list(short_items_inside(items.value["short"], own))
            lowest = items.value["lowest"]
            if len(lowest):
                grams, first = shingles(own, width)
                near = lowest[np.minimum(np.searchsorted(lowest, grams), len(lowest) - 1)] == grams
                texts = np.unique(np.searchsorted(first, np.flatnonzero(near), side="right") - 1)
                found += [(t, i, share) for t in texts.tolist()
                          for i, share in items_inside(items.value, grams[first[t]:first[t + 1]], least)]
            at, item, share = zip(*found) if found else ((), (), ())
            at = pa.array(at, pa.int64())
            yield pa.record_batch({"doc_id": batch["doc_id"].take(at), "row_key": batch["row_key"].take(at),
                                   "item": pa.array(item, pa.int32()), "containment": pa.array(share, pa.float64())})
    return run


def contained_items(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text", width: int = 5, least: float = 0.8) -> DataFrame:
    """`doc_id, item_id, containment, row_key`: documents that hold at least `least` of an item's `width`-word shingles.

    Words are runs of letters and digits in lower case; an item with fewer words is held by texts that have all of them
    in a row. Null texts and those without words hold nothing and are held by nothing. Repeated rows
    give repeated results, null ids are kept. An empty table on either side gives no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    rows = keyed(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + 16)).head()[0] or 0
    passes = -(-size // ITEM_BYTES)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(passes, 1)))
    kind = dict(rows.dtypes)["doc_id"]
    found = spark.createDataFrame([], f"doc_id {kind}, item_id {dict(items.dtypes)['item_id']}, containment double, "
                                      "row_key long")
    for p in range(passes):
        here = items.where(part == p).collect()
        index = index_items([r["text"] for r in here], width)
        if not len(index["lowest"]) and not index["short"]:
            continue
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(here)],
                                      f"item int, item_id {dict(items.dtypes)['item_id']}")
        matches = rows.mapInArrow(_search(spark.sparkContext.broadcast(index), width, least),
                                  f"doc_id {kind}, row_key long, item int, containment double")
        found = found.unionByName(matches.join(F.broadcast(names), "item").drop("item"))
    return found


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no benchmark item, with all their columns."""
    held = stage(contained_items(docs, benchmark).select(F.col("row_key").alias("_held")).distinct(), "contaminated")
    return docs.join(held, F.xxhash64(docs["doc_id"], docs["text"]) == held["_held"], "left_anti")


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Every benchmark item that stands in a document, with the share of it that does."""
    found = contained_items(read_table(spark, corpus, "documents"), read_table(spark, corpus, "benchmark"))
    return found.select("doc_id", "item_id", "containment")
