"""Hard negatives for contrastive training: rows of another label that are nearly as like an anchor as its positives.

Both the positives and the negatives are found by threshold joins over an index that leaves out, for each row, the last
dimensions, as long as their norm is too small to matter at the threshold. The products over the indexed dimensions plus
the norms of what was left out bound each score, and only rows that can reach the threshold are scored in full. The
threshold starts high and is lowered for anchors that have not found enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefold.llm.vector_blocks import TILE, exact_type, first_of_each, matrices, whole_numbers, with_all_rows
from lakefold.sinks.staging import stage
from lakefold.sources.lake import read_table

#: The share of the threshold that the part of a row outside the index may contribute at most.
OUTSIDE = 0.3
#: Thresholds, as shares of the greatest score that counts. The last step goes down to the least that counts.
STEPS = 0.9, 0.7, 0.5, 0.3


def build_index(rows: np.ndarray, allowed: float) -> tuple[np.ndarray, np.ndarray]:
    """The indexed part of each row, as columns up to the last dimension that any row needs, and the norm of the rest,
    which is at most `allowed`."""
    rest = np.sqrt(np.cumsum((rows.astype(float) ** 2)[:, ::-1], axis=1))[:, ::-1]
    indexed = rest > allowed
    kept = indexed.sum(axis=1)  # norms of the rest fall, so these are the first dimensions
    outside = np.append(rest, np.zeros((len(rows), 1)), axis=1)[np.arange(len(rows)), kept]
    width = int(kept.max(initial=0))
    return np.where(indexed[:, :width], rows[:, :width], 0).astype(rows.dtype), outside


def reaching(anchors: np.ndarray, rows: np.ndarray, index: tuple, least: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, row and score of every pair whose inner product is at least the anchor's threshold."""
    part, outside = index
    norm = np.linalg.norm(anchors.astype(float), axis=1)
    bound = anchors[:, :part.shape[1]] @ part.T + (norm * (1 + 1e-6))[:, None] * outside
    a, r = np.nonzero(bound >= least[:, None] - 1)
    score = np.concatenate([np.einsum("ij,ij->i", anchors[a[i:i + (1 << 16)]], rows[r[i:i + (1 << 16)]])
                            for i in range(0, len(a), 1 << 16)] or [np.zeros(0)])
    enough = score >= least[a]
    return a[enough], r[enough], score[enough].astype(np.int64)


def fill_windows(anchors: dict, rows: dict, windows: dict, most: int, same_label: bool) -> tuple[np.ndarray, ...]:
    """Window, row id and score of the `most` best rows in each window of scores.

    `anchors` and `rows` have vectors `x`, `id` and `label`; `windows` has the position of its `anchor` and the scores
    `low` and `high` that it spans. Rows count whose label is (or is not) the anchor's, but never the anchor itself.
    """
    energy = np.argsort(-(rows["x"] ** 2).sum(axis=0), kind="stable")
    kind = exact_type(anchors["x"], rows["x"])
    x, y = anchors["x"][:, energy].astype(kind), rows["x"][:, energy].astype(kind)
    norm = np.linalg.norm(anchors["x"], axis=1)
    greatest = np.ceil(norm * np.linalg.norm(rows["x"], axis=1).max(initial=0)) + 1
    low = np.maximum(windows["low"], -greatest[windows["anchor"]]).astype(np.int64)
    high = np.minimum(windows["high"], greatest[windows["anchor"]]).astype(np.int64)
    results = [np.zeros((3, 0), np.int64)]
    open_windows = np.flatnonzero(low <= high)
    for step in (*STEPS, None):
        if not len(open_windows):
            break
        aim = low[open_windows] if step is None else np.maximum(
            low[open_windows], (step * high[open_windows]).astype(np.int64))
        active, own = np.unique(windows["anchor"][open_windows], return_inverse=True)
        least = np.full(len(active), np.iinfo(np.int64).max)
        np.minimum.at(least, own, aim)
        index = build_index(y, max(OUTSIDE * (least / np.maximum(norm[active], 1)).min(), 0))
        scale = int(greatest[active].max()) + 1
        found = [np.zeros((3, 0), np.int64)]
        for i in range(0, len(active), TILE[1]):
            some = active[i:i + TILE[1]]
            inside = np.flatnonzero((own >= i) & (own < i + TILE[1]))
            which = open_windows[inside]
            for j in range(0, len(y), TILE[0]):
                a, r, score = reaching(x[some], y[j:j + TILE[0]], [part[j:j + TILE[0]] for part in index],
                                       least[i:i + TILE[1]])
                r = r + j
                fits = ((anchors["label"][some[a]] == rows["label"][r]) == same_label) & (
                    anchors["id"][some[a]] != rows["id"][r])
                a, r, score = a[fits], r[fits], score[fits]
                order = np.lexsort((rows["id"][r], -score, a))
                a, r, score = a[order], r[order], score[order]
                # In order of anchor and falling score, a window's rows follow its greatest score.
                begin = np.searchsorted(a * 2 * scale + scale - score, (own[inside] - i) * 2 * scale + scale - high[which])
                at = begin[:, None] + np.arange(most)
                w, k = np.nonzero(at < len(a))
                at = at[w, k]
                within = (a[at] == own[inside][w] - i) & (score[at] >= low[which][w])
                found.append(np.stack([which[w], rows["id"][r[at]], score[at]])[:, within])
        hits = np.concatenate(found, axis=1)
        hits = hits[:, first_of_each(hits[0], hits[2], hits[1], most)]
        # Only rows at or above an anchor's threshold are all known. A window is done with enough of them.
        reached = least[np.searchsorted(active, windows["anchor"][hits[0]])] if hits.size else hits[0]
        full = np.bincount(hits[0][hits[2] >= reached], minlength=len(low))[open_windows] >= most
        done = full | (least[own] <= low[open_windows])
        results.append(hits[:, np.isin(hits[0], open_windows[done])])
        open_windows = open_windows[~done]
    return tuple(np.concatenate(results, axis=1))


def _side(table: pa.Table, x: np.ndarray) -> dict:
    return {"x": x, "id": table["id"].to_numpy(), "label": table["label"].to_numpy()}


def mine_negatives(vectors: DataFrame, asked: F.Column, label: F.Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """`anchor_id, positive_id, rank, negative_id, positive_score, negative_score`: for each row where `asked` holds (an
    anchor) and each of its `positives` most similar rows of the same label, the first `negatives` rows of another label
    whose score is `least` to `most` percent of the positive's.

    A score is the inner product of components times 256, rounded down; higher scores come first, equal ones by smaller
    id. Rows take no part without an id, a label or a vector, or with a component that is null or not finite. Rows that share
    the anchor's id count as the anchor itself; shorter vectors are filled up with zeros.
    """
    rows = stage(vectors.select(F.col(vector_id).cast("long").alias("id"), whole_numbers(F.col(vector)).alias("x"),
                                label.cast("long").alias("label"), F.coalesce(asked, F.lit(False)).alias("asked"))
                 .where("id is not null and x is not null and label is not null"), "vectors")
    anchors = rows.where("asked").groupBy("id").agg(F.min(F.struct("x", "label")).alias("row")).select("id", "row.*")
    rows = rows.select("id", "x", "label")

    def alike(some: pa.Table, block: pa.Table) -> pa.Table:
        own, held = matrices(some["x"], block["x"])
        every = np.arange(len(own))
        ends = np.full(len(own), float("inf"))
        window, row, score = fill_windows(_side(some, own), _side(block, held),
                                          {"anchor": every, "low": -ends, "high": ends}, positives, True)
        return pa.table({"id": some["id"].to_numpy()[window], "positive_id": row, "positive_score": score})

    def hard(some: pa.Table, block: pa.Table) -> pa.Table:
        own, held = matrices(some["x"], block["x"])
        lists = some["positives"].combine_chunks()
        anchor, each = lists.value_parent_indices().to_numpy(), lists.flatten()
        place, positive, score = (each.field(i).to_numpy() for i in range(3))
        windows = {"anchor": anchor, "low": -(-least * score // 100), "high": most * score // 100}
        window, row, found = fill_windows(_side(some, own), _side(block, held), windows, negatives, False)
        return pa.table({"anchor_id": some["id"].to_numpy()[anchor[window]], "place": place[window],
                         "positive_id": positive[window], "negative_id": row, "positive_score": score[window],
                         "negative_score": found})

    first = lambda keys, score, row: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row))
    near = with_all_rows(anchors, rows, alike, "id long, positive_id long, positive_score long")
    near = (near.withColumn("place", first(["id"], "positive_score", "positive_id")).where(F.col("place") <= positives)
            .groupBy("id").agg(F.collect_list(F.struct("place", "positive_id", "positive_score")).alias("positives")))
    paired = stage(anchors.join(near, "id"), "anchors")
    found = with_all_rows(paired, rows, hard, "anchor_id long, place int, positive_id long, negative_id long, "
                                              "positive_score long, negative_score long")
    return (found.withColumn("rank", first(["anchor_id", "place"], "negative_score", "negative_id"))
            .where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_negatives(spark: SparkSession, corpus: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding. Every seventh counts under the next label, as noise in labels would
    have it."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(read_table(spark, corpus, "embeddings"), F.col("vec_id") % 50 == 0, label)


#: The same as SQL over `embeddings`, by scoring all pairs.
EMBEDDING_NEGATIVES_SQL = """
WITH v AS (
    SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
           list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS x
    FROM embeddings WHERE label IS NOT NULL AND embedding IS NOT NULL
                      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
pairs AS (
    SELECT a.vec_id AS anchor_id, r.vec_id, a.label = r.label AS alike, list_inner_product(a.x, r.x)::BIGINT AS score
    FROM v a JOIN v r ON a.vec_id % 50 = 0 AND a.vec_id <> r.vec_id),
positives AS (
    SELECT * FROM pairs WHERE alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT p.anchor_id, p.vec_id AS positive_id,
       row_number() OVER (PARTITION BY p.anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INTEGER AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN pairs n ON p.anchor_id = n.anchor_id AND NOT n.alike
    AND 50 * p.score <= 100 * n.score AND 100 * n.score <= 95 * p.score
QUALIFY rank <= 3
"""
