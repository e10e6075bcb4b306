"""Shards of equal row counts that keep linked documents together, by balanced label propagation.

A label is a shard. In every round each linked document looks at the shards of the documents it is linked to and asks
to move to the most frequent one; a shard takes in as many as its quota still allows and as leave it in the same round,
so full shards swap documents. Documents without links can go
anywhere, so they are placed last and fill every shard to its exact quota.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefold.llm.numbering import crc32, number_within
from lakefold.sinks.staging import stage
from lakefold.sources.lake import read_table

#: A group larger than this part of a shard's quota is linked in pieces of about that size: it can't fit one shard, and
#: pieces that leave room fill shards evenly.
PIECE = 1 / 2


def text_links(docs: DataFrame, piece_rows: int) -> DataFrame:
    """`(row, towards, size)`: each row of equal texts and the first row of its group, for groups of two or more.

    `docs` has `row` and `text_key`. Groups of more than `piece_rows` rows are cut into pieces by a hash of the row;
    there are at most count / piece_rows such groups.
    """
    large = (docs.groupBy("text_key").count().where(F.col("count") > piece_rows)
             .select("text_key", F.ceil(F.col("count") / piece_rows).alias("pieces")))
    pieces = docs.join(F.broadcast(large), "text_key", "left").withColumn(
        "piece", F.coalesce(F.pmod(F.xxhash64("row"), F.col("pieces")), F.lit(0)))
    firsts = (pieces.groupBy("text_key", "piece").agg(F.min("row").alias("towards"), F.count(F.lit(1)).alias("size"))
              .where("size > 1"))
    return pieces.join(firsts, ["text_key", "piece"]).select("row", "towards", "size")


def admitted(asks: dict[tuple[int, int], int], free: dict[int, int]) -> Counter:
    """How many of the rows that ask to move from one shard to another can do so in one round, by pair of shards.

    Rows whose wishes form a circle of shards swap places. A shard without further circles takes in what it has room
    for, which makes room where those rows come from. What is left could only move to full shards.
    """
    wishes, free, moves = defaultdict(dict), free.copy(), Counter()
    for (here, there), n in asks.items():
        wishes[here][there] = n
    open_shards, path = dict.fromkeys(shard for pair in asks for shard in pair), []
    while open_shards:
        path = path or [next(iter(open_shards))]
        here = path[-1]
        if not wishes[here]:
            path.pop()
            del open_shards[here]
            for source in open_shards:
                n = min(wishes[source].pop(here, 0), max(free[here], 0))
                if n:
                    moves[source, here] += n
                    free[here] -= n
                    free[source] += n
            continue
        there = next(iter(wishes[here]))
        if there not in path:
            path.append(there)
            continue
        circle = path[path.index(there):]
        pairs = list(zip(circle, circle[1:] + [there]))
        n = min(wishes[a][b] for a, b in pairs)
        for a, b in pairs:
            moves[a, b] += n
            wishes[a][b] -= n
            if not wishes[a][b]:
                del wishes[a][b]
        path = path[:path.index(there) + 1]
    return moves


def propagate(labels: DataFrame, links: DataFrame, quota: int) -> DataFrame:
    """Move rows towards the shards of the rows they are linked to; no shard takes in rows beyond `quota`.

    `labels` has one `(row, shard)` for every linked row, `links` has `(row, towards)`. A link pulls only `row`; give
    it in both directions to pull both. Ties between shards go to the smaller number. It ends when no row can move, or
    when a round has left no fewer rows that want to.
    """
    spark, before = labels.sparkSession, None
    while True:
        votes = (links.join(labels.select(F.col("row").alias("towards"), F.col("shard").alias("to")), "towards")
                 .groupBy("row", "to").count())
        best = votes.groupBy("row").agg(F.max(F.struct("count", -F.col("to"))).alias("best"))
        own = labels.join(votes.select("row", F.col("to").alias("shard"), F.col("count").alias("here")),
                          ["row", "shard"], "left")
        asks = stage(own.join(best, "row").where(F.col("best")["count"] > F.coalesce("here", F.lit(0)))
                     .select("row", "shard", (-F.col("best")["col2"]).alias("to")), "shard-moves")
        wanted = {(r["shard"], r["to"]): r["count"] for r in asks.groupBy("shard", "to").count().collect()}
        free = dict.fromkeys((shard for pair in wanted for shard in pair), quota)
        free |= {r["shard"]: quota - r["count"] for r in labels.groupBy("shard").count().collect()}
        room = admitted(wanted, free)
        if not room or before is not None and sum(wanted.values()) >= before:
            return labels
        before = sum(wanted.values())
        rooms = spark.createDataFrame([(*pair, n) for pair, n in room.items()], "shard int, to int, room long")
        moves = (number_within(asks, ["shard", "to"], "row", "turn").join(F.broadcast(rooms), ["shard", "to"])
                 .where("turn < room").select("row", "to"))
        labels = stage(labels.join(moves, "row", "left").select("row", F.coalesce("to", "shard").alias("shard")),
                       "shard-labels")


def balanced_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id, size, text_crc32, law, shard, slot, grown_shard` for every row; shards 0 to `shards` - 1.

    Row counts of two shards differ by one at most (law `rows`), slots count each shard's rows from 0. Rows of equal
    text share a shard as far as the quotas allow. `size` is the text's UTF-8 bytes plus 16. A null text has the size
    of an empty one and is equal to it. Null ids and repeated rows are rows like any other. `grown_shard` is null:
    under this law a further shard takes rows from all others anew. An empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stage(docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 16).cast("long").alias("size"),
                             crc32(body).alias("text_crc32"), F.unhex(F.sha2(body, 256)).alias("text_key"))
                 .withColumn("row", F.monotonically_increasing_id()), "shard-rows")
    total = rows.count()
    quota, longer = divmod(total, shards)
    piece = max(1, int(quota * PIECE))
    links = stage(text_links(rows.select("row", "text_key"), piece), "shard-links")

    # The first row of each group starts in a shard of its own turn, large groups first; the others follow it.
    firsts = stage(links.where("row = towards").withColumn("class", F.floor(F.log2("size")).cast("int")), "shard-firsts")
    larger = Window.orderBy(F.desc("class")).rowsBetween(Window.unboundedPreceding, -1)
    turns = firsts.groupBy("class").count().withColumn("before", F.coalesce(F.sum("count").over(larger), F.lit(0)))
    seeds = (number_within(firsts, ["class"], "row", "turn").join(F.broadcast(turns), "class")
             .select("row", F.pmod(F.col("turn") + F.col("before"), F.lit(shards)).cast("int").alias("seed")))
    start = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")
    labels = stage(links.select("row").join(seeds, "row", "left").select("row", F.coalesce("seed", start).alias("shard")),
                   "shard-labels")
    labels = propagate(labels, links.where("row <> towards").select("row", "towards"), quota)

    # Linked rows keep their shard up to its quota; all others fill what is left, shard by shard.
    allowed = F.lit(quota) + (F.col("shard") < longer).cast("int")
    placed = stage(number_within(labels, ["shard"], "row", "slot").where(F.col("slot") < allowed), "shard-placed")
    spark = docs.sparkSession
    upto = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (spark.range(shards).select(F.col("id").cast("int").alias("shard"))
            .join(placed.groupBy("shard").agg(F.count(F.lit(1)).alias("taken")), "shard", "left")
            .select("shard", F.coalesce("taken", F.lit(0)).alias("taken"))
            .withColumn("room", allowed - F.col("taken"))
            .withColumn("begin", F.coalesce(F.sum("room").over(upto), F.lit(0))).collect())
    rest = stage(rows.select("row").join(placed, "row", "left_anti").withColumn("all", F.lit(0)), "shard-rest")
    turn = F.col("turn")
    shard, slot = F.lit(None).cast("int"), F.lit(None).cast("long")
    for gap in gaps:
        here = (turn >= gap["begin"]) & (turn < gap["begin"] + gap["room"])
        shard = F.when(here, F.lit(gap["shard"])).otherwise(shard)
        slot = F.when(here, turn - gap["begin"] + gap["taken"]).otherwise(slot)
    filled = number_within(rest, ["all"], "row", "turn").select("row", shard.alias("shard"), slot.alias("slot"))
    return (rows.join(placed.unionByName(filled), "row")
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"),
                    F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")))


def document_shards(spark: SparkSession, corpus: str) -> DataFrame:
    """Deal all documents to 40 shards of equal row counts, copies of a text together."""
    return balanced_shards(read_table(spark, corpus, "documents"), 40)
