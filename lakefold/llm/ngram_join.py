"""Near-duplicate groups: documents linked by the Jaccard similarity of their word n-gram sets, found with tries.

1. Each document becomes a set of n-gram hashes. Equal sets are one node from here on.
2. All n-grams have one global order: first a fixed part of them, chosen by hash and sorted by how many sets have them,
   then the others, the most frequent last. Two sets of the wanted similarity must share one of the first n-grams of
   each in that order (the prefix filter), so nodes that share one are put in one candidate group. An n-gram that only
   one set has leads nowhere, and most texts have enough of those to fill their prefix.
3. The sets of a candidate group go into a trie, common n-grams first, so that sets share the beginnings of their
   paths. Each set walks the trie with the overlap so far and leaves a branch as soon as the n-grams that remain can't
   reach the similarity, or when everything below is already in its own group.

Every link counts, none is estimated, and no step lists all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefold.llm.textbytes import Words, mixed, shingles, slices, words
from lakefold.operators.graph import connected_components
from lakefold.sinks.staging import stage
from lakefold.sources.lake import read_table

#: N-grams that make up at least one part in COMMON of all repetitions in the corpus are put last in the global order.
#: There can't be more than COMMON of them, which bounds what is sent to every task. The result doesn't depend on it.
COMMON = 1 << 18
#: Part of all n-grams whose sets are counted. Texts of which more than about a third also stands elsewhere become
#: candidates; a larger part would spare some of them and shuffle more.
COUNTED = 0.3
#: N-grams of a candidate group that one task takes. A larger group is cut into blocks, and each pair of blocks meets.
BLOCK = 1_500_000
#: Bits of the filter for texts that have candidates. In a corpus with very many, more texts are shuffled than needed.
FILTER_BITS = 1 << 27


def _sets(found: Words, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of all texts, sorted by text and global order: values that have this order, the text of each,
    and how many each text has. `common` is sorted by value in its first row and has ranks in the second."""
    value = found.hashes >> np.uint64(1)
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    if common.shape[1]:
        at = np.minimum(np.searchsorted(common[0], value), common.shape[1] - 1)
        value = np.where(common[0][at] == value, common[1][at], value)
    order = np.argsort(value, kind="stable")
    order = order[np.argsort(text[order], kind="stable")]
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], text[new], np.bincount(text[new], minlength=len(found.first) - 1)


def _node(value: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set; 0 for the empty one."""
    if not len(value):
        return np.zeros(len(count), np.int64)
    begins = np.concatenate([[0], np.cumsum(count)[:-1]])
    total = np.add.reduceat(np.append(mixed(value), np.uint64(0)), np.minimum(begins, len(value)))
    return np.where(count > 0, mixed(total + count.astype(np.uint64)) | np.uint64(1), 0).view(np.int64)


NOTHING = np.zeros((2, 0), np.uint64)


def _describe(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            value, _, count = _sets(shingles(words(batch["text"]), width), NOTHING)
            again = np.sort(value)
            same = again[1:] == again[:-1]
            begins = np.flatnonzero(same & ~np.append(False, same[:-1]))
            ends = np.flatnonzero(same & ~np.append(same[1:], False))
            # The batch's repeated n-grams and their counts go with its first row.
            repeated = [list(zip(again[begins].astype(np.int64).tolist(), (ends - begins + 2).tolist()))]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "row_key": batch["row_key"], "n": pa.array(count, pa.int64()),
                "node": pa.array(_node(value, count)),
                "repeated": pa.array([[{"value": v, "count": c} for v, c in x] for x in repeated]
                                     + [None] * (len(batch) - 1),
                                     pa.list_(pa.struct({"value": pa.int64(), "count": pa.int64()})))})
    return run


def _prefixes(width: int, percent: int, common):
    """The counted n-grams of each set, and those of the others that are in its prefix whatever the counts.

    `spare` says how many more counted n-grams a set has than its prefix is long.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            found = shingles(words(batch["text"]), width)
            plain, _, count = _sets(found, NOTHING)
            node = _node(plain, count)
            value, text, count = _sets(found, common.value)
            place = np.arange(len(value)) - np.repeat(np.cumsum(count) - count, count)
            prefix = count - (percent * count + 99) // 100 + 1
            low = value < np.uint64(int(COUNTED * (1 << 63)))
            spare = np.bincount(text[low], minlength=len(count)) - prefix
            yield pa.record_batch({"gram": pa.array(value[low].view(np.int64)), "node": pa.array(node[text[low]]),
                                   "spare": pa.array(spare[text[low]].astype(np.int32))})
            lead = ~low & (place < prefix[text])
            value, name = value[lead], node[text[lead]]
            order = np.lexsort((name, value))
            value, name = value[order], name[order]
            new = np.ones(len(value), bool)
            new[1:] = value[1:] != value[:-1]
            hub = name[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            # Sets that share an n-gram within this batch are tied to one of them, which alone stands for the n-gram.
            tied = np.unique(np.stack([hub[hub != name], name[hub != name]]), axis=1)
            hubs = np.unique(tied[0])
            knot = lambda x: mixed(x.view(np.uint64)).view(np.int64)
            gram = np.concatenate([value[new].view(np.int64), knot(tied[0]), knot(hubs)])
            yield pa.record_batch({"gram": pa.array(gram), "node": pa.array(np.concatenate([name[new], tied[1], hubs])),
                                   "spare": pa.nulls(len(gram), pa.int32())})
    return run


def _find(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def trie_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (i, j) between sets whose similarity is `percent` or more, enough to join all that are connected."""
    size = [len(s) for s in sets]
    flat, at = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.bincount(at, minlength=len(flat))
    rank = np.empty(len(flat), np.int64)
    rank[np.argsort(-held, kind="stable")] = np.arange(len(flat))
    shared = int((held > 1).sum())  # n-grams of one set only come last and can be left out
    ranks = np.split(rank[at], np.cumsum(size)[:-1])
    parent, links = list(range(len(sets))), []
    # A node: [n-grams on the way to it, children by first n-gram, smallest set below, most n-grams below, member, set]
    root = [[], {}, 1 << 60, 0, -1, []]

    def enough(overlap, a, b):
        return overlap * (100 + percent) >= percent * (a + b)

    for i in sorted(range(len(sets)), key=size.__getitem__):
        path = np.sort(ranks[i][ranks[i] < shared]).tolist()
        own, n = set(path), size[i]
        below = {r: len(path) - k for k, r in enumerate(path)}
        todo = [(root, 0, len(path))]
        while todo:
            node, overlap, left = todo.pop()
            if node[4] >= 0 and _find(parent, node[4]) == _find(parent, i):
                continue
            hits = [r for r in node[0] if r in own]
            if hits:
                overlap, left = overlap + len(hits), below[hits[-1]] - 1
            if not enough(overlap + min(left, node[3]), n, node[2]):
                continue
            for j in node[5]:
                if enough(overlap, n, size[j]) and _find(parent, i) != _find(parent, j):
                    links.append((i, j))
                    parent[_find(parent, i)] = _find(parent, j)
            inside = [(child, overlap, left) for first, child in node[1].items() if first in own]
            todo += [(child, overlap, left) for first, child in node[1].items() if first not in own] + inside
        # Add the set's own path, splitting a node where the path leaves it.
        node, k = root, 0
        while True:
            way = node[0]
            same = 0
            while same < len(way) and k < len(path) and way[same] == path[k]:
                same, k = same + 1, k + 1
            if same < len(way):
                rest = [way[same:], node[1], node[2], node[3], node[4], node[5]]
                node[0], node[1], node[3], node[5] = way[:same], {way[same]: rest}, node[3] + len(way) - same, []
            if node is root and not node[1] and not node[5]:
                node[4] = i
            elif node[4] >= 0 and _find(parent, node[4]) != _find(parent, i):
                node[4] = -1
            node[2], node[3] = min(node[2], n), max(node[3], len(path) - k)
            if k == len(path):
                node[5].append(i)
                break
            if path[k] not in node[1]:
                node[1][path[k]] = [path[k:], {}, n, 0, i, [i]]
                break
            node = node[1][path[k]]
    return links


def _verify(width: int, percent: int):
    keys = ["part", "low", "high"]

    def links(group: pd.DataFrame) -> pd.DataFrame:
        value, _, count = _sets(shingles(words(pa.array(group["text"], pa.large_string())), width), NOTHING)
        sets, node = np.split(value, np.cumsum(count)[:-1]), group["node"].to_numpy()
        found = np.array(trie_links(sets, percent), np.int64).reshape(-1, 2)
        return pd.DataFrame({"src": node[found[:, 0]], "dst": node[found[:, 1]]})

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # rows of the group that the last batch ended in
        for batch in batches:
            groups = [g for _, g in batch.groupby(keys, sort=False)]
            for g in groups:
                if held and tuple(held[0][keys].iloc[0]) != tuple(g[keys].iloc[0]):
                    yield links(pd.concat(held))
                    held = []
                held.append(g)
        if held:
            yield links(pd.concat(held))
    return run


def possibly_in(keys: DataFrame, key: str) -> Callable[[Column], Column]:
    """A condition that holds for all values of the column `key` of `keys` and for few others: a table of FILTER_BITS bits,
    one of which is set for each value."""
    bit = F.pmod(F.col(key), F.lit(FILTER_BITS))
    parts = keys.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    held = np.zeros(FILTER_BITS // 8 + 4096 * 2, np.uint8)
    for part, bits in parts:
        held[4096 * part:4096 * part + len(bits)] = np.frombuffer(bits, np.uint8)
    table = keys.sparkSession.sparkContext.broadcast(held)

    @F.arrow_udf("boolean")
    def known(part: pa.Array, place: pa.Array) -> pa.Array:
        part, place = part.to_numpy(), place.to_numpy()
        return pa.array(table.value[4096 * part + place // 8] >> (place % 8).astype(np.uint8) & 1 > 0)

    def condition(value: Column) -> Column:
        own = F.pmod(value, F.lit(FILTER_BITS))
        return known(F.bitmap_bucket_number(own), F.bitmap_bit_position(own))
    return condition


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80, carry: bool = False) -> DataFrame:
    """One row per input row: `doc_id, n_shingles, component_id`, and with `carry` the `row_key` of the input row and the
    `family` it is in, a number that rows without an id have too, and only texts without words lack.

    Two documents are linked when their sets of `width`-word shingles share at least `percent` % of their union. Words
    are split at ASCII white space, A-Z in lower case; a text with fewer words is one shingle. `component_id` is the
    smallest id that can be reached by links. A null text or one without words has no shingles and is linked with
    nothing. Rows without an id take part, but their id is never the smallest. Repeated rows are in one group. An
    empty table gives no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    rows = keyed(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    sets = stage(rows.mapInArrow(_describe(width), f"doc_id {dict(rows.dtypes)['doc_id']}, row_key long, n long, "
                                 "node long, repeated array<struct<value:long,count:long>>"), "shingle-sets")
    counts = sets.select(F.inline("repeated")).groupBy("value").agg(F.sum("count").alias("count"))
    least = (sets.select(F.inline("repeated")).agg(F.sum("count")).head()[0] or 0) / COMMON
    counts = counts.where(F.col("count") >= least).toPandas().sort_values(["count", "value"], ascending=[False, True])
    last = np.arange(len(counts), 0, -1).astype(np.uint64) + np.uint64(1 << 63)
    by_value = np.argsort(counts["value"].to_numpy(np.int64))
    common = spark.sparkContext.broadcast(
        np.stack([counts["value"].to_numpy(np.int64)[by_value].view(np.uint64), last[by_value]]))

    grams = rows.select("text").mapInArrow(_prefixes(width, percent, common), "gram long, node long, spare int")
    shared = stage(grams.withColumn("held", F.count(F.lit(1)).over(Window.partitionBy("gram"))).where("held > 1"),
                   "shared-grams")
    counted = shared.where("spare is not null").distinct()
    in_set = Window.partitionBy("node")
    leading = (counted.withColumns({"place": F.row_number().over(in_set.orderBy("held", "gram")),
                                    "all": F.count(F.lit(1)).over(in_set)}).where("place <= all - spare"))
    prefixes = leading.select("gram", "node").unionByName(shared.where("spare is null").select("gram", "node"))
    near = (prefixes.withColumn("hub", F.min("node").over(Window.partitionBy("gram"))).where("node <> hub")
            .select(F.col("node").alias("src"), F.col("hub").alias("dst")).distinct())
    groups = connected_components(near).withColumnRenamed("component", "part")

    # One row stands for each set; its text is read again for the sets that have candidates.
    chosen = sets.where("n > 0").groupBy("node").agg(F.min("row_key").alias("row_key"), F.first("n").alias("n"))
    chosen = stage(chosen.join(groups, "node"), "near-candidates")
    blocks = (chosen.groupBy("part").agg(F.sum("n").alias("n")).where(F.col("n") > BLOCK)
              .select("part", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    meeting = (chosen.join(blocks, "part", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
               .withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("row_key", "node", "part", F.least("own", "other").alias("low"),
                       F.greatest("own", "other").alias("high")))
    # Few texts have candidates, and only they are shuffled to meet the list.
    texts = (rows.select("row_key", "text").where(possibly_in(chosen, "row_key")(F.col("row_key"))).join(meeting, "row_key")
             .repartition("part", "low", "high").sortWithinPartitions("part", "low", "high"))
    links = stage(texts.mapInPandas(_verify(width, percent), "src long, dst long"), "near-links")
    joined = connected_components(links)

    nodes = sets.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    named = stage(nodes.join(joined, "node"), "near-groups")
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(smallest, "component").select(
        "node", "component_id", F.col("component").alias("family")).unionByName(
        nodes.join(joined, "node", "left_anti").where("node is not null")
        .select("node", F.col("least").alias("component_id"), F.col("node").alias("family")))
    return (sets.join(named, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    *(["row_key", "family"] if carry else [])))


def keyed(docs: DataFrame) -> DataFrame:
    """`docs` with `row_key`, a hash of id and text that names a row even where its id is null or repeated."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def one_of_each_family(docs: DataFrame) -> DataFrame:
    """One row of `docs` for each near-duplicate group, with all columns: that with the smallest id, and of several
    with this id the one whose `row_key` is smallest. Rows without an id come last.

    Texts without words are no duplicates and stay.
    """
    families = stage(near_duplicates(docs, carry=True).where("family is not null")
                     .select("family", "row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key").alias("turn")),
                     "near-families")
    first = (families.groupBy("family").agg(F.min("turn").alias("first"), F.count(F.lit(1)).alias("rows"))
             .where("rows > 1").select("family", F.col("first.row_key").alias("first")))
    # Rows that go, and those that stay but are there several times.
    stays = (F.col("row_key") == F.col("first")).alias("_stays")
    copies = stage(families.join(first, "family").groupBy(F.col("row_key").alias("_key"), stays).count()
                   .where("not _stays or count > 1").drop("count"), "near-copies")
    key = F.xxhash64(docs["doc_id"], docs["text"])
    kept = docs.join(copies, key == copies["_key"], "left_anti")
    repeated = copies.where("_stays")
    if repeated.head(1):
        rows = docs.select(F.struct("*").alias("row"), key.alias("_key")).join(repeated, "_key")
        kept = kept.unionByName(rows.dropDuplicates(["_key"]).select("row.*"))
    return kept


def document_families(spark: SparkSession, corpus: str) -> DataFrame:
    """Every document with the near-duplicate group it belongs to."""
    return near_duplicates(read_table(spark, corpus, "documents"))
