"""Packing tokenised documents into sequences of fixed length, as a cutting-stock problem.

Every document is cut into full sequences and a shorter rest. Which rests share a sequence is decided on the histogram
of their lengths alone, however many documents there are: a linear program chooses how often to use each pattern of
lengths, and new patterns come from a knapsack that the program's dual prices define. The rounded pattern counts are
then handed to the documents by their rank within their length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefold.llm.numbering import number_within
from lakefold.llm.textbytes import slices
from lakefold.sinks.staging import stage
from lakefold.sources.lake import read_table

#: Lengths are rounded up to a multiple of this in the program, which wastes half of it for each piece at most.
UNIT = 8
#: The program stops when its value is this close to the best possible one.
GAP = 2e-4
STALLED = 200
#: How the vocabulary file's tokeniser splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(file: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Vocabulary of a byte-level BPE file, given as its text: the id of each token's bytes, and of each special token.

    Raises ValueError for other kinds of tokeniser. Such files write a byte that isn't printable as the next free
    character from 256 on.
    """
    whole = json.loads(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    special = {t["content"]: t["id"] for t in whole["added_tokens"]}
    vocabulary, merges = whole["model"]["vocab"], whole["model"].get("merges", [])
    ids = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if whole["model"]["type"] != "BPE" or (whole["pre_tokenizer"] or {}).get("type") != "ByteLevel" or ids != sorted(ids):
        raise ValueError("not a byte-level BPE whose ids follow its merges")
    return {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}, special


def token_ids(file: str) -> Callable[[str], np.ndarray]:
    """A function that gives a text's ids under the byte-level BPE file with this text."""
    import tiktoken
    from tokenizers import Tokenizer
    ranks, special = byte_ranks(file)
    fast = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its expression can't take in a run of a million blanks
            return np.array(Tokenizer.from_str(file).encode(text, add_special_tokens=False).ids, np.uint32)
    return ids


def _cut(file, length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(file.value)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            at, start, size, crc, total = [], [], [], [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                ids = np.append(encode(text or ""), np.uint32(0)).astype("<u4").tobytes()
                for s in range(0, len(ids), 4 * length):
                    piece = ids[s:s + 4 * length]
                    at.append(i)
                    start.append(s // 4)
                    size.append(len(piece) // 4)
                    crc.append(zlib.crc32(piece))
                    total.append(len(ids) // 4)
            yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(at, pa.int64())),
                                   **{k: pa.array(v, pa.int64()) for k, v in (("start", start), ("length", size),
                                                                             ("ids_crc32", crc), ("doc_tokens", total))}})
    return run


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of `capacity` with pieces of these sizes and prices, each as often as wanted."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for c in range(1, capacity + 1):
        fits = np.searchsorted(sizes, c, side="right")
        best[c] = best[c - 1]
        if fits:
            value = best[c - sizes[:fits]] + prices[:fits]
            k = int(value.argmax())
            if value[k] > best[c] + 1e-12:
                best[c], choice[c] = value[k], k
    pattern, c = np.zeros(len(sizes)), capacity
    while c > 0:
        if choice[c] < 0:
            c -= 1
        else:
            pattern[choice[c]] += 1
            c -= sizes[choice[c]]
    return best[capacity], pattern


def cutting_stock(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """`(times, pattern)`: patterns of pieces that fit `capacity` and together use each size `demand` times exactly.

    Column generation: the simplex method over patterns, the next one always priced by `best_pattern`.
    """
    m = len(sizes)
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    # A good start: long pieces with the piece that fills their sequence, where there are enough of those.
    place = {size: k for k, size in enumerate(sizes.tolist())}
    for k, size in enumerate(sizes.tolist()):
        other = place.get(capacity - size)
        if 2 * size > capacity and other is not None and demand[other] >= demand[k]:
            patterns[other, k] = 1
            inverse[other, k] = -inverse[other, other] * inverse[k, k]
    # Slightly uneven demands keep the method from going round in circles where many pieces are equally rare; it also
    # ends when the last STALLED patterns have saved nothing.
    times = inverse @ (demand + np.random.default_rng(5).uniform(0, 1e-3, m))
    least, since = times.sum(), 0
    while since < STALLED:
        prices = inverse.sum(axis=0)
        value, new = best_pattern(prices, sizes, capacity)
        if value <= 1 + 1e-9 or times.sum() * (1 - 1 / value) <= max(0.5, GAP * times.sum()):
            break
        step = inverse @ new
        ratio = np.where(step > 1e-9, times / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        times = np.maximum(times - ratio[out] * step, 0)
        times[out] = ratio[out]
        patterns[:, out] = new
        inverse[out] /= step[out]
        others = np.arange(m) != out
        inverse[others] -= np.outer(step[others], inverse[out])
        since = 0 if times.sum() < least * (1 - 1e-6) else since + 1
        least = min(least, times.sum())
    chosen, left = [], demand.astype(np.int64).copy()
    for k in np.argsort(-times):
        pattern = patterns[:, k].astype(np.int64)
        used = pattern > 0
        n = min(int(times[k] + 1e-2), int((left[used] // pattern[used]).min()))
        if n:
            chosen.append((n, pattern))
            left -= n * pattern
    while left.any():  # what rounding down has left: fill with the longest pieces that fit
        pattern, room = np.zeros(m, np.int64), capacity
        for k in range(m - 1, -1, -1):
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        used = pattern > 0
        n = int((left[used] // pattern[used]).min())
        chosen.append((n, pattern))
        left -= n * pattern
    return chosen


def packed_sequences(docs: DataFrame, tokenizer: str, length: int = 1024, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """One row per piece: `doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`.

    A document's tokens are those of its text and a final 0; a null text counts as empty. Piece `start` to
    `start + length` of them stands in `sequence_id` from `offset` on, and `ids_crc32` is the checksum of its ids as
    little-endian 32-bit numbers. A special token's name in a text is that token, as the tokenizers library reads it.
    Null ids and repeated rows are packed like any other. An empty table gives no rows. Other columns are not read. `tokenizer` is the path of a
    byte-level BPE file, and `length` a multiple of 8.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    with open(tokenizer, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    byte_ranks(shared.value)  # refuses an unsuitable file before any task starts
    cut = rows.mapInArrow(_cut(shared, length), f"doc_id {dict(rows.dtypes)['doc_id']}, start long, length long, "
                                               "ids_crc32 long, doc_tokens long")
    pieces = stage(cut.withColumn("units", F.ceil(F.col("length") / UNIT).cast("int"))
                   .withColumn("piece", F.monotonically_increasing_id()), "token-pieces")
    demand = {r["units"]: r["count"] for r in pieces.groupBy("units").count().collect()}
    if not demand:
        return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                             F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    sizes = np.array(sorted(demand))
    plan = cutting_stock(sizes, np.array([demand[s] for s in sizes.tolist()]), length // UNIT)
    # For each length, the ranks that a pattern takes, how many in each sequence, and the pattern's first sequence.
    shares, sequence, taken = [], 0, np.zeros(len(sizes), np.int64)
    for times, pattern in plan:
        for k in np.flatnonzero(pattern):
            each = int(pattern[k])
            shares.append((int(sizes[k]), int(taken[k]), int(taken[k]) + each * times, each, sequence))
            taken[k] += each * times
        sequence += times
    table = F.broadcast(spark.createDataFrame(shares, "units int, low long, high long, each long, first long"))
    ranked = number_within(pieces, ["units"], "piece", "rank").join(table, "units").where("rank >= low and rank < high")
    before = Window.partitionBy("sequence_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    return (ranked.withColumn("sequence_id", F.expr("first + (rank - low) div each"))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))


def document_sequences(spark: SparkSession, corpus: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, with the tokeniser of the folder TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_sequences(read_table(spark, corpus, "documents"), tokenizer)
