"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton reports the vocabulary pieces that end at each character. A Viterbi pass keeps the best score
up to there and how many pieces it took. Ties go to the piece that begins first, as in the tokeniser, so the counts are
those of a full tokenisation.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.llm.textbytes import slices
from lakefold.sources.lake import read_table

#: What the vocabulary writes for a space. Every word begins with one.
SPACE = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN = 10.0
#: Words whose counts a task keeps; then it starts anew. Longer words than KEPT_LENGTH, such as whole paragraphs in
#: languages without spaces, seldom come again and are not kept, which bounds the memory.
KEPT = 500_000
KEPT_LENGTH = 32


def unigram_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


def piece_counter(vocabulary: list[tuple[str, float]]) -> Callable[[str], int]:
    """A function that counts the pieces of a word (which begins with SPACE)."""
    import ahocorasick
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary:
        if piece:
            automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    unknown = min(score for _, score in vocabulary) - UNKNOWN
    by_byte = {f"<0x{b:02X}>" for b in range(256)} <= {piece for piece, _ in vocabulary}

    def count(word: str) -> int:
        scores, counts, strange = [0.0], [0], [False]
        matches = automaton.iter(word)
        end, match = next(matches, (len(word), None))
        for at, character in enumerate(word):
            best, pieces, single = None, 0, False
            while end == at:  # the longest, which begins first, comes first
                length, score = match
                score += scores[at + 1 - length]
                single |= length == 1
                if best is None or score > best:
                    best, pieces = score, counts[at + 1 - length] + 1
                end, match = next(matches, (len(word), None))
            odd = False
            if not single and (best is None or scores[at] + unknown > best):
                best, odd = scores[at] + unknown, True
                # Without pieces for single bytes, neighbouring unknown characters are one piece.
                pieces = counts[at] + (len(character.encode()) if by_byte else not strange[at])
            scores.append(best)
            counts.append(pieces)
            strange.append(odd)
        return counts[-1]
    return count


class _Counts(dict):
    """Piece counts of the words seen so far."""

    def __init__(self, count: Callable[[str], int]):
        self.count = count

    def __missing__(self, word: str) -> int:
        if len(word) > KEPT_LENGTH:
            return self.count(SPACE + word)
        if len(self) >= KEPT:
            self.clear()
        self[word] = n = self.count(SPACE + word)
        return n


def _counted(vocabulary):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Counts(piece_counter(vocabulary.value))
        for batch in (part for whole in batches for part in slices(whole, "text")):
            counts = []
            for text in batch["text"].to_pylist():
                text = (text or "").replace(" ", SPACE)
                counts.append(sum(map(known.__getitem__, text.removeprefix(SPACE).split(SPACE))) if text else 0)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": pa.array(counts, pa.int64())})
    return run


def token_counts(docs: DataFrame, vocabulary: list[tuple[str, float]], doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """`doc_id, n_tokens` for every row. A null text counts as empty and has no tokens; null ids and repeated rows are
    counted like any other. An empty table gives no rows. Other columns are not read."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return rows.mapInArrow(_counted(shared), f"doc_id {dict(rows.dtypes)['doc_id']}, n_tokens long")


def document_tokens(spark: SparkSession, corpus: str) -> DataFrame:
    """Token count of every document, with the pieces of the folder TOKENIZER_DIR.

    The file's pieces and scores are read as a unigram vocabulary. Made for byte-pair merges, it would itself split some words
    in another way, so these are the counts of a unigram tokeniser with its pieces, not of the merges.
    """
    vocabulary = unigram_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts(read_table(spark, corpus, "documents"), vocabulary)
