"""Log probabilities of texts under a hierarchical Pitman-Yor model of their characters.

The model predicts each byte of a text from the bytes before it. Every context that occurs is a restaurant whose
customers are the bytes seen after it; its parent is the context without the first byte, and each of its tables sends
one customer there. Gibbs sampling draws the tables of each byte given all others, and the predictive probabilities of the
samples are averaged.

Contexts that end in the same bytes form a subtree, which one task can seat on its own. Subtrees meet only in the
shortest contexts, whose number doesn't depend on the corpus: these get the sums of the tables of all subtrees.

For comparison every text also gets its probability under single-word frequencies with add-half smoothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.llm.quality import held_out
from lakefold.llm.textbytes import BASE, BLANK, LOWER, byte_column, mixed, slices, words
from lakefold.sinks.staging import stage
from lakefold.sources.lake import read_table

#: Bytes before a byte that its probability depends on.
ORDER = 6
#: Length of the contexts that subtrees share.
SHARED = 2
#: Sampling passes over all restaurants, and the first of them that count.
SWEEPS, BURN_IN = 10, 4
#: Discount and strength by length of the context.
DISCOUNT, STRENGTH = (0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.8), (1.0,) * 7
#: Customers up to which the ways to seat them are tabulated, and tables up to which each number is weighed by itself.
ROW, FEW_TABLES = 1024, 64
#: Every task gets the counts of words that make up at least one part in FREQUENT of the corpus, and the predictions of
#: at most FREQUENT bytes with their contexts, the most frequent ones. Those of all others are joined.
FREQUENT = 4_000_000
#: Subtrees are seated together until they have this many bytes with their contexts.
TOGETHER = 1_000_000
#: Stands for the end of a text among the words.
END = 0
#: Bits of a key below the context that names its subtree.
SUBTREE = 8 * (ORDER - SHARED)


def byte_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words in lower case, a space after each, and a final 0; and where each text begins."""
    data, bounds = byte_column(texts)
    blank = BLANK[data]
    data = np.where(blank, np.uint8(32), np.maximum(LOWER[data], np.uint8(1)))
    first = np.zeros(len(data), bool)
    first[bounds[:-1][bounds[:-1] < len(data)]] = True
    before = np.append(True, blank[:-1])[:len(data)] | first
    keep = ~(blank & before)
    last = np.append(first[1:], True)[:len(data)]
    # Texts that end in a word get the space after it, and all get the 0.
    kept = np.append(0, np.cumsum(keep))[bounds]
    open_end = np.zeros(len(bounds) - 1, np.int64)
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    open_end[full] = ~blank[bounds[1:][full] - 1]
    size = np.diff(kept) + open_end + 1
    begins = np.append(0, np.cumsum(size))
    out = np.zeros(begins[-1], np.uint8)
    text = np.repeat(np.arange(len(size)), np.diff(kept))
    out[np.arange(kept[-1]) - kept[text] + begins[text]] = data[keep]
    out[begins[1:][open_end > 0] - 2] = 32
    return out, begins


def grams(stream: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Each byte in the lowest place and the ORDER bytes before it above, the nearest highest; 0 before a text begins."""
    value = stream.astype(np.int64)
    depth = np.arange(len(stream)) - np.repeat(begins[:-1], np.diff(begins))
    for k in range(1, ORDER + 1):
        value[k:] |= np.where(depth[k:] >= k, stream[:-k], 0).astype(np.int64) << (8 * (ORDER + 1 - k))
    return value


def _tally(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    key, n = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(key)
    key, n = key[order], n[order]
    begins = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    return key[begins], np.add.reduceat(n, begins) if len(begins) else n


def _once(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    key = np.sort(key)
    begins = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    return key[begins], np.diff(np.append(begins, len(key)))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (kind 0) and of bytes with their contexts (kind 1) in the texts to learn from. What bytes follow
    in other texts is listed too, with a count of 0."""
    def written(kind, key, n):
        return pa.record_batch({"kind": pa.array(np.full(len(key), kind, np.int32)), "key": pa.array(key),
                                "n": pa.array(n.astype(np.int64))})

    held: list[list] = [[], []]
    for batch in (part for whole in batches for part in slices(whole, "text")):
        learned, others = batch.filter(batch["learn"])["text"], batch.filter(pc.invert(batch["learn"]))["text"]
        found = words(learned).hashes.view(np.int64)
        other = np.unique(grams(*byte_stream(others)))
        held[0].append(_once(np.append(found, np.full(len(learned), END))))
        held[1] += [_once(grams(*byte_stream(learned))), (other, np.zeros(len(other), np.int64))]
        for kind in (0, 1):
            if len(held[kind]) >= 8:
                held[kind] = [_tally(held[kind])]
                if len(held[kind][0][0]) > 2_000_000:
                    yield written(kind, *held[kind].pop())
    for kind in (0, 1):
        if held[kind]:
            yield written(kind, *_tally(held[kind]))


@lru_cache(maxsize=None)
def table_growth(discount: float) -> np.ndarray:
    """[n, t]: how much more ways there are to seat n customers at t + 1 tables than at t, each weighed by its table sizes."""
    out, tables = np.zeros((ROW + 1, 2 * FEW_TABLES + 2)), np.arange(ROW + 2)
    ways = np.where(tables == 1, 0, -np.inf)  # logarithms of generalised Stirling numbers
    with np.errstate(divide="ignore", invalid="ignore"):
        for n in range(1, ROW):
            ways = np.logaddexp(np.append(-np.inf, ways[:-1]), ways + np.log(np.maximum(n - discount * tables, 0)))
            out[n + 1, 1:n + 1] = np.exp(ways[2:n + 2] - ways[1:n + 1])[:out.shape[1] - 1]
    return out


def _uniform(draw: np.ndarray) -> np.ndarray:
    return (draw >> np.uint64(11)) * 2.0 ** -53


def _many_tables(customers: np.ndarray, others: np.ndarray, base: np.ndarray, discount: float,
                 draw: np.ndarray) -> np.ndarray:
    """`seat` for dishes with many tables, whose number is nearly normal around its most likely value. The number of ways
    comes from a saddle point, given by the logarithm of its distance from one."""
    def at(y):
        share = -np.expm1(discount * y)
        tables = customers * share / (discount * -np.expm1(y) * np.exp((discount - 1) * y))
        return tables, (others + discount * tables) * base * share / (discount * (tables + 1 - share))

    low, high = np.full(len(customers), -60.0), np.full(len(customers), -1e-9)
    for _ in range(50):
        middle = (low + high) / 2
        more = at(middle)[1] > 1
        low, high = np.where(more, middle, low), np.where(more, high, middle)
    (fewer, rising), (more, falling) = at(low * 1.001), at(low * 0.999)
    spread = np.sqrt(np.maximum((more - fewer) / np.maximum(np.log(rising / falling), 1e-12), 0))
    u, v = (_uniform(mixed(draw ^ np.uint64(k))) for k in (1, 2))
    normal = np.sqrt(-2 * np.log1p(-u)) * np.cos(2 * np.pi * v)
    return np.clip(np.rint(at(low)[0] + 0.5 + normal * spread), 1, customers)


def seat(customers: np.ndarray, others: np.ndarray, base: np.ndarray, discount: float, draw: np.ndarray) -> np.ndarray:
    """Draw the number of tables of each dish from its distribution, given its customers and all other tables.

    t + 1 tables are likelier than t by the growth in ways to seat the customers, times `base`, times `others` (the
    strength and the discount for each table of other dishes) and the discount for each of the t. `draw` holds 64 random
    bits for each dish, so the result doesn't depend on which dishes are seated together.
    """
    tables, growth = np.minimum(customers, 1).astype(float), table_growth(discount)
    at = np.flatnonzero(customers > 1)
    n, others, base, draw = customers[at], others[at], base[at], draw[at]
    row = np.minimum(n, ROW).astype(np.int64)  # more customers hardly change how likely a few tables are
    many = (n > FEW_TABLES) & (growth[row, FEW_TABLES] * (others + discount * FEW_TABLES) * base > 1)
    if many.any():
        tables[at[many]] = _many_tables(n[many], others[many], base[many], discount, draw[many])
        at, row, others, base, draw = (x[~many] for x in (at, row, others, base, draw))
    weight, total, t = np.ones(len(at)), np.ones(len(at)), 1
    while len(at):
        ratio = growth[row, t] * (others + discount * t) * base
        weight = weight * ratio
        total = total + weight
        draw = draw * BASE + np.uint64(1)
        t += 1
        # Each number in turn is taken with its share of all weights so far.
        tables[at[_uniform(draw) * total < weight]] = t
        on = np.flatnonzero((weight > 1e-4 * total) | (ratio > 1)) if t < 2 * FEW_TABLES else []
        at, row, others, base, weight, total, draw = (x[on] for x in (at, row, others, base, weight, total, draw))
    return tables


def sample(key: np.ndarray, customers: np.ndarray, lengths: range, above: tuple[np.ndarray, np.ndarray],
           sweeps: int = SWEEPS, burn_in: int = BURN_IN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seat the restaurants of the given context lengths, longest first.

    `key` has the longest contexts with a byte each, sorted, as `grams` writes them, and `customers` how often the byte
    came there. `above` has the same for contexts one byte shorter than the shortest, with their predictions. Returns
    the averaged prediction for each key, and the keys above with the tables of the last sample that belong to them.
    """
    parent, place, rooms, name = [], [], [], []
    for k in lengths:
        name.append(mixed(key.view(np.uint64) ^ mixed(np.uint64([k]))))
        context = key >> 8
        place.append(np.cumsum(np.append(False, context[1:] != context[:-1])[:len(key)]))
        rooms.append(int(place[-1][-1]) + 1 if len(key) else 0)
        key, up = np.unique((key >> 16 << 8) | (key & 255), return_inverse=True)
        parent.append(up)
    outer = above[1][np.searchsorted(above[0], key)]
    levels = range(len(lengths))
    guests, tables, chance = [customers] * len(lengths), [np.ones(len(p)) for p in parent], [outer] * (len(lengths) + 1)
    for i in reversed(levels):
        chance[i] = chance[i + 1][parent[i]]
    total = np.zeros(len(customers))
    for sweep in range(sweeps):
        arrived = customers
        for i, k in zip(levels, lengths):
            back = STRENGTH[k] + DISCOUNT[k] * np.bincount(place[i], tables[i], rooms[i])
            others = back[place[i]] - DISCOUNT[k] * tables[i]
            draw = mixed(name[i] + np.uint64(sweep))
            guests[i], tables[i] = arrived, seat(arrived, others, chance[i + 1][parent[i]], DISCOUNT[k], draw)
            arrived = np.bincount(parent[i], tables[i], len(chance[i + 1]))
        for i, k in reversed(list(zip(levels, lengths))):
            size = STRENGTH[k] + np.bincount(place[i], guests[i], rooms[i])
            back = STRENGTH[k] + DISCOUNT[k] * np.bincount(place[i], tables[i], rooms[i])
            chance[i] = (guests[i] - DISCOUNT[k] * tables[i]
                         + back[place[i]] * chance[i + 1][parent[i]]) / size[place[i]]
        if sweep >= burn_in:
            total += chance[0]
    return total / max(sweeps - burn_in, 1), key, arrived


def _subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of whole subtrees, from batches sorted by key."""
    held, size = [], 0
    for batch in batches:
        key, n = (batch[c].to_numpy() for c in ("key", "n"))
        if size >= TOGETHER and len(key):
            same = int(np.searchsorted(key >> SUBTREE, held[-1][0][-1] >> SUBTREE, side="right"))
            held.append((key[:same], n[:same]))
            if same == len(key):
                continue
            yield tuple(np.concatenate(x) for x in zip(*held))
            held, size, key, n = [], 0, key[same:], n[same:]
        if len(key):
            held.append((key, n))
            size += len(key)
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def _tables(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, n in _subtrees(batches):
            _, above, tables = sample(key, n, range(ORDER, SHARED, -1), shared.value, BURN_IN)
            yield pa.record_batch({"key": pa.array(above), "n": pa.array(tables)})
    return run


def _predictions(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, n in _subtrees(batches):
            chance, _, _ = sample(key, n, range(ORDER, SHARED, -1), shared.value)
            yield pa.record_batch({"key": pa.array(key), "n": pa.array(n), "gain": pa.array(np.log10(chance))})
    return run


def columns(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The two columns of a table, sorted by the first. They come as Arrow data, which has no object for each row."""
    first, second = (c.to_numpy() for c in df.toArrow().columns)
    order = np.argsort(first)
    return first[order], second[order]


def byte_predictions(counts: DataFrame) -> DataFrame:
    """`key, n, gain` for each `key, n` of `counts`: the log10 probability of a byte after its context.

    The shared contexts are first seated as if every byte had a table of its own in its subtree, then with the tables
    that the subtrees had under those predictions.
    """
    def shared(customers: DataFrame):
        key, n = columns(customers)
        chance, _, _ = sample(key, n, range(SHARED, -1, -1), (np.arange(256), np.full(256, 1 / 256)))
        return counts.sparkSession.sparkContext.broadcast((key, chance))

    above = F.shiftleft(F.shiftright("key", 8 * (ORDER + 1 - SHARED)), 8).bitwiseOR(F.col("key").bitwiseAND(F.lit(255)))
    subtrees = counts.repartition(F.shiftright("key", SUBTREE)).sortWithinPartitions("key")
    first = shared(counts.groupBy(above.alias("key")).agg(F.sum("n").alias("n")))
    tables = subtrees.mapInArrow(_tables(first), "key long, n double").groupBy("key").agg(F.sum("n").alias("n"))
    return stage(subtrees.mapInArrow(_predictions(shared(tables)), "key long, n long, gain double"), "byte-predictions")


def most_frequent(predictions: DataFrame) -> DataFrame:
    """The rows with the highest `n`, at most FREQUENT of them; rows of equal `n` are all in or all out."""
    sizes = predictions.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    within = sizes["n"][sizes["count"].cumsum() <= FREQUENT]
    return predictions.where(F.col("n") >= int(within.min())) if len(within) else predictions.limit(0)


def look_up(wanted: np.ndarray, key: np.ndarray, gain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gain of each wanted key, 0 for those that are not in the sorted `key`; and which are."""
    if not len(key):
        return np.zeros(len(wanted)), np.zeros(len(wanted), bool)
    order = np.argsort(wanted)  # neighbours are found near each other, in the processor's cache
    ordered = wanted[order]
    at = np.minimum(np.searchsorted(key, ordered), len(key) - 1)
    same = key[at] == ordered
    found, known = np.empty(len(wanted)), np.empty(len(wanted), bool)
    found[order], known[order] = np.where(same, gain[at], 0), same
    return found, known


def _score(model):
    def sums(wanted, first, key, gain):
        """Of each text: the gains of known keys, their number, and the other keys."""
        found, known = look_up(wanted, key, gain)
        total, seen, rare = (np.append(0, np.cumsum(x))[first] for x in (found, known, ~known))
        return np.diff(total), np.diff(seen), pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(wanted[~known]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_word, by_byte = model.value
        for batch in (part for whole in batches for part in slices(whole, "text", 1 << 20)):
            found = words(batch["text"])
            gain, known, rare = sums(found.hashes.view(np.int64), found.first, *by_word)
            stream, begins = byte_stream(batch["text"])
            score, _, rare_bytes = sums(grams(stream, begins), begins, *by_byte)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_tokens": pa.array(np.diff(found.first) + 1), "n_known": pa.array(known),
                "gain": pa.array(gain), "score": pa.array(score), "rare": rare, "rare_bytes": rare_bytes})
    return run


def language_scores(docs: DataFrame, held: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score` for every row.

    Both models learn from the rows for which `held` is false. Tokens are the words between ASCII white space, A-Z in
    lower case, and one end; a null text has only the end. `score` is the log10 probability of the whole text and
    `base_score` that under smoothed frequencies of single words. Null ids and repeated rows are scored, and learned
    from, like any other. Without training rows all bytes and words are equally likely. An empty table gives no rows.
    Other columns are read only by `held`.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(~held, F.lit(False)).alias("learn"))
    counts = stage(rows.select("text", "learn").mapInArrow(_count, "kind int, key long, n long")
                   .groupBy("kind", "key").agg(F.sum("n").alias("n")), "text-counts")
    by_word = counts.where("kind = 0").select("key", "n")
    tokens, kinds, ends = by_word.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)),
                                      F.coalesce(F.sum(F.when(F.col("key") == END, F.col("n"))), F.lit(0))).head()
    top = columns(by_word.where(F.col("n") >= tokens / FREQUENT))
    by_byte = byte_predictions(counts.where("kind = 1").select("key", "n"))
    usual = columns(most_frequent(by_byte).select("key", F.col("gain").cast("float")))
    model = spark.sparkContext.broadcast(((top[0], np.log10(top[1] + 0.5)), usual))
    scored = stage(rows.select("doc_id", "text").mapInArrow(
        _score(model), f"doc_id {dict(rows.dtypes)['doc_id']}, n_tokens long, n_known long, gain double, score double, "
                       "rare array<long>, rare_bytes array<long>").withColumn("row", F.monotonically_increasing_id()),
                   "text-scores")
    rare = (scored.select("row", F.explode("rare").alias("key")).join(by_word, "key", "left").groupBy("row")
            .agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest")))
    rare_bytes = (scored.select("row", F.explode("rare_bytes").alias("key")).groupBy("row", "key").count()
                  .join(by_byte.select("key", F.col("gain").alias("each")), "key").groupBy("row")
                  .agg(F.sum(F.col("count") * F.col("each")).alias("rest_bytes")))
    whole = float(np.log10(tokens + 0.5 * (kinds + 1)))
    base = F.col("gain") + F.coalesce("rest", F.lit(0.0)) + float(np.log10(ends + 0.5)) - F.col("n_tokens") * whole
    return (scored.drop("rare", "rare_bytes").join(rare, "row", "left").join(rare_bytes, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
                    (F.col("score") + F.coalesce("rest_bytes", F.lit(0.0))).alias("score")))


def document_likelihood(spark: SparkSession, corpus: str) -> DataFrame:
    """Log probability of every document, from models that have not seen one document in five."""
    out = held_out(F.col("doc_id"), 5, 1)
    found = language_scores(read_table(spark, corpus, "documents"), out)
    return found.select("doc_id", out.alias("held_out"), *found.columns[1:])
