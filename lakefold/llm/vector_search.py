"""The rows with the highest inner products for each query vector, exactly, by searching two cover trees together.

Queries and rows are each put in a tree whose nodes cover their vectors by a ball. Two balls bound every inner product
between them; a pair of nodes is left out when that bound is below the worst result of each query in the one.
"""

from __future__ import annotations

from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefold.llm.vector_blocks import TILE, exact_type, first_of_each, matrices, whole_numbers, with_all_rows
from lakefold.sinks.staging import stage
from lakefold.sources.lake import read_table

#: Vectors that need no further division; most children of a node; fewest vectors that make a child of their own.
LEAF, CHILDREN, SMALLEST = 64, 32, 16


class Node(NamedTuple):
    """Vectors `low:high` in the tree's order, all within `radius` of `centre`; `children` share them out."""

    centre: np.ndarray
    radius: float
    low: int
    high: int
    children: tuple


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, Node]:
    """An order of the points and the root of a tree over them in that order.

    The children of a node are balls of at most half its radius around points that lie further apart than that. Points
    in sparse surroundings, where such balls would hold hardly anything else, stay together in one more child.
    """
    order = np.arange(len(points))

    def node(low: int, high: int, dense: bool = True) -> Node:
        own = points[order[low:high]]
        centre = own.mean(axis=0)
        away = np.linalg.norm(own - centre, axis=1)
        radius = float(away.max(initial=0))
        if not dense or high - low <= LEAF or radius == 0:
            return Node(centre, radius, low, high, ())
        nearest, ball = np.full(high - low, np.inf), np.full(high - low, -1)
        for i in range(CHILDREN):
            free = np.flatnonzero(nearest > radius / 2)
            if not len(free):
                break
            off = np.linalg.norm(own - own[free[0]], axis=1)
            closer = (off < nearest) & (off <= radius / 2)
            nearest[closer], ball[closer] = off[closer], i
        ball[np.bincount(ball + 1, minlength=CHILDREN + 1)[ball + 1] < SMALLEST] = -1
        if ball.max() < 0:
            return Node(centre, radius, low, high, ())
        by_ball = np.argsort(ball, kind="stable")
        order[low:high] = order[low:high][by_ball]
        edges = np.flatnonzero(np.diff(ball[by_ball], prepend=-2, append=CHILDREN))
        return Node(centre, radius, low, high, tuple(node(low + a, low + b, ball[by_ball[a]] >= 0)
                                                     for a, b in zip(edges.tolist(), edges[1:].tolist())))

    return order, node(0, len(points))


def greatest_product(a: Node, b: Node) -> float:
    """No vector of `a` has a greater inner product with one of `b`."""
    x, y = np.linalg.norm(a.centre), np.linalg.norm(b.centre)
    slack = 1e-6 * (x + a.radius) * (y + b.radius)
    return float(a.centre @ b.centre) + x * b.radius + y * a.radius + a.radius * b.radius + slack


def highest_products(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                     most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, row id and inner product of the `most` best rows of each query, its own id left out."""
    (asked, query_root), (held, row_root) = cover_tree(queries), cover_tree(rows)
    kind = exact_type(queries, rows)
    queries, query_ids, rows, row_ids = queries[asked].astype(kind), query_ids[asked], rows[held].astype(kind), row_ids[held]
    score = np.full((len(queries), most), -np.inf)
    found = np.zeros((len(queries), most), np.int64)

    def compare(a: int, b: int, low: int, high: int) -> None:
        """Take the rows `low:high` into the results of queries `a:b`."""
        size = 8 * most  # small at first, as nothing can be left out before there are results
        while low < high:
            end = min(low + size, high)
            products = queries[a:b] @ rows[low:end].T
            q, r = np.nonzero(products >= score[a:b, -1:])
            other = query_ids[a + q] != row_ids[low + r]
            q, r = q[other], r[other]
            if len(q):
                touched = np.unique(q)
                key = np.concatenate([np.repeat(touched, most), q])
                value = np.concatenate([score[a + touched].ravel(), products[q, r]])
                ids = np.concatenate([found[a + touched].ravel(), row_ids[low + r]])
                best = first_of_each(key, value, ids, most)
                score[a + touched], found[a + touched] = value[best].reshape(-1, most), ids[best].reshape(-1, most)
            low, size = end, min(2 * size, TILE[0])

    waiting = [(-np.inf, 0, query_root, row_root)]
    turn = 1
    while waiting:
        bound, _, a, b = heappop(waiting)
        if -bound < score[a.low:a.high, -1].min(initial=np.inf):
            continue
        if not a.children and not b.children:
            for begin in range(a.low, a.high, TILE[1]):
                compare(begin, min(begin + TILE[1], a.high), b.low, b.high)
            continue
        first = b.children and (b.radius >= a.radius or not a.children)
        for x, y in ((a, c) for c in b.children) if first else ((c, b) for c in a.children):
            heappush(waiting, (-greatest_product(x, y), turn, x, y))
            turn += 1
    q, r = np.nonzero(score > -np.inf)
    return query_ids[q], found[q, r], score[q, r].astype(np.int64)


def nearest(vectors: DataFrame, asked: F.Column, most: int = 5, vector_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """`query_id, rank, vec_id, score`: for each row where `asked` holds, the `most` other rows (all, if fewer) with the
    highest inner products of components times 256, rounded down. Equal scores are ranked by smaller id.

    Rows take no part without an id, without a vector, or with a component that is null or not finite. Rows that
    share the query's id count as the query itself; shorter vectors are filled up with zeros. Other columns are not read.
    """
    rows = stage(vectors.select(F.col(vector_id).cast("long").alias("id"), whole_numbers(F.col(vector)).alias("x"),
                                F.coalesce(asked, F.lit(False)).alias("asked")).where("id is not null and x is not null"),
                 "vectors")
    queries = rows.where("asked").groupBy("id").agg(F.min("x").alias("x"))

    def compare(some: pa.Table, block: pa.Table) -> pa.Table:
        own, held = matrices(some["x"], block["x"])
        query, row, score = highest_products(own, some["id"].to_numpy(), held, block["id"].to_numpy(), most)
        return pa.table({"query_id": query, "vec_id": row, "score": score})

    found = with_all_rows(queries, rows.select("id", "x"), compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, corpus: str) -> DataFrame:
    """The five rows most like every fiftieth embedding."""
    return nearest(read_table(spark, corpus, "embeddings"), F.col("vec_id") % 50 == 0)


#: The same as SQL over `embeddings`, by scoring all pairs.
EMBEDDING_NEIGHBOURS_SQL = """
WITH v AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS x FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0)
SELECT q.vec_id AS query_id,
       row_number() OVER (PARTITION BY q.vec_id ORDER BY list_inner_product(q.x, r.x) DESC, r.vec_id)::INTEGER AS rank,
       r.vec_id, list_inner_product(q.x, r.x)::BIGINT AS score
FROM v q JOIN v r ON q.vec_id % 50 = 0 AND q.vec_id <> r.vec_id
QUALIFY rank <= 5
"""
