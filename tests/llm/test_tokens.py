import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from lakefold.llm.packing import cutting_stock, document_sequences, packed_sequences
from lakefold.llm.token_counts import _Counts, token_counts, unigram_vocabulary
from tests.conftest import data_dir
from tests.llm.odd_rows import ODD, documents

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_a_full_tokenisation(spark):
    vocabulary = unigram_vocabulary(PIECES)
    exact = Tokenizer(models.Unigram(vocabulary, 0, True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    rows = ODD + [(50, "  two  spaces "), (51, "<s> <0x41> ▁x\n\n\ty")]
    got = token_counts(documents(spark, rows), vocabulary).collect()
    assert Counter(map(tuple, got)) == Counter((i, len(exact.encode(t or "").ids)) for i, t in rows)


def test_equal_scores_follow_the_tokenizer(spark):
    vocabulary = [("?", 0.0), ("▁", -1.0), ("a", -1.0), ("aa", -2.0), ("aaa", -3.0), ("b", -1.0), ("ab", -2.0), ("▁a", -2.0)]
    exact = Tokenizer(models.Unigram(vocabulary, 0, False))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    rows = [(i, t) for i, t in enumerate(["aaaa", "aab ab", "xxaxb", "aaaaaaabx", "b"])]
    got = token_counts(documents(spark, rows), vocabulary).collect()
    assert Counter(map(tuple, got)) == Counter((i, len(exact.encode(t).ids)) for i, t in rows)


def test_only_short_words_are_kept():
    known = _Counts(len)
    assert known["word"] == 5 and known["long" * 1000] == 4001 and list(known) == ["word"]


def test_cutting_stock_uses_every_piece():
    sizes, demand = np.array([3, 5, 7, 11, 16]), np.array([50, 41, 33, 20, 4])
    plan = cutting_stock(sizes, demand, 16)
    assert sum(n * p for n, p in plan).tolist() == demand.tolist()
    assert all(p @ sizes <= 16 for _, p in plan)
    assert sum(n for n, _ in plan) <= 1.1 * (sizes @ demand) / 16 + 1


def _whole(pieces, rows):
    """Every token id lies in one piece, and sequences have no gaps."""
    exact = Tokenizer.from_file(BYTES)
    want = Counter()
    for i, text in rows:
        ids = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for s in range(0, len(ids), 1024):
            want[i, s, len(ids[s:s + 1024]), zlib.crc32(ids[s:s + 1024].tobytes()), len(ids)] += 1
    assert Counter(tuple(r)[:5] for r in pieces) == want
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    return sum(r.length for r in pieces) / (1024 * len(sequences))


def test_packing_odd_rows(spark):
    rows = ODD + [(50, "a <|endoftext|> b"), (51, "a" + " " * 1_500_000 + "b")]
    _whole(packed_sequences(documents(spark, rows), BYTES).collect(), rows)
    assert packed_sequences(documents(spark).limit(0), BYTES).count() == 0


def test_packing_leaves_little_room(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    pieces = document_sequences(spark, data_dir("sf0.01")).collect()
    assert _whole(pieces, [tuple(r) for r in docs.collect()]) > 0.98
