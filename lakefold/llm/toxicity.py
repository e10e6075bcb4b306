"""Toxicity of texts by gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features say how often a text insults (words of a list, also where letters are replaced by look-alike digits and
signs), how close insults stand to a second person, and how much it shouts: capitals, exclamation marks, symbols. The
list is completed from the labels with words that occur almost only in toxic texts, in whatever language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.llm.quality import SHOUTS, SYMBOLS, THRESHOLD, UPPER, held_out, training_labels
from lakefold.llm.textbytes import LOWER, MARKS, by_slices, byte_column, counts, slices, words
from lakefold.sinks.staging import stage
from lakefold.sources.lake import read_table

#: Insults, as plain words in lower case.
INSULTS = (
    "idiot idiots moron morons stupid dumb dumbass loser losers trash garbage pathetic worthless disgusting clown clowns "
    "scum fool fools imbecile cretin jerk creep freak pig vermin filth filthy bastard bitch asshole shit crap fuck fucking "
    "fucker retard retarded slut whore lowlife degenerate subhuman useless ugly "
    "idiota imbécil estúpido basura asqueroso payaso inútil idiote stupide ordure minable dégoûtant connard salaud "
    "dumm dummkopf trottel abschaum widerlich erbärmlich wertlos arschloch").split()
#: Words that address the reader.
SECOND_PERSON = "you your yours yourself u ur tu te toi vous votre du dich dir dein ihr euch usted ustedes tú ti vosotros".split()
#: Words between an insult and such a word that still count as near.
NEAR = 5

#: Signs read as the letter they stand for: 0 o, 1 i, 3 e, 4 a, 5 s, 7 t, @ a, $ s, ! i.
LOOKALIKE = LOWER.copy()
LOOKALIKE[list(b"013457@$!")] = list(b"oieastasi")
INSIDE_MARKS = MARKS & (LOOKALIKE == LOWER)

#: About the most labelled documents that are learned from; beyond it a random part of about that size is taken. The
#: trees have few leaves and a dozen features, so more rows would not change them much.
TRAINING_ROWS = 200_000
#: A word is learned as an insult when at least this many toxic texts have it and they are at least this share of all
#: that do. The bound on labelled documents also bounds these words, which are sent to every task as hashes.
LEARNED_TEXTS, LEARNED_SHARE = 4, 0.7
#: Steps between 0 and 1 to which scores of the trees are rounded before the calibration is fitted to their counts.
SCORE_STEPS = 1000


def _names(listed: list[str] | tuple[str, ...]) -> np.ndarray:
    return np.unique(words(pa.array([" ".join(listed)])).hashes)


INSULT_NAMES, PERSON_NAMES = _names(INSULTS), _names(SECOND_PERSON)


def _word_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic texts, and how many in all, have each word."""
    for batch in (part for whole in batches for part in slices(whole, "text")):
        found = words(pc.utf8_lower(batch["text"]), MARKS)
        text = np.repeat(np.arange(len(batch)), np.diff(found.first))
        order = np.lexsort((text, found.hashes))
        name, text = found.hashes[order], text[order]
        first = np.append(True, (name[1:] != name[:-1]) | (text[1:] != text[:-1]))[:len(name)]
        name, toxic = name[first], batch["y"].to_numpy()[text[first]]
        begins = np.flatnonzero(np.append(True, name[1:] != name[:-1])[:len(name)])
        yield pa.record_batch({
            "word": pa.array(name[begins].view(np.int64)), "texts": pa.array(np.diff(np.append(begins, len(name)))),
            "toxic": pa.array(np.add.reduceat(toxic, begins).astype(np.int64) if len(begins) else begins)})


def learned_insults(labelled: DataFrame) -> np.ndarray:
    """Hashes of words that occur almost only in toxic texts. `labelled` has `text` and `y` (1 for toxic)."""
    words_in = labelled.mapInArrow(_word_texts, "word long, texts long, toxic long").groupBy("word").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    strong = words_in.where((F.col("toxic") >= LEARNED_TEXTS) & (F.col("toxic") >= LEARNED_SHARE * F.col("texts")))
    return np.sort(np.array([r["word"] for r in strong.select("word").collect()], np.int64).view(np.uint64))


def toxic_features(texts: pa.Array, learned: np.ndarray) -> np.ndarray:
    """A row of features for each text; `learned` has hashes of further insults. Null counts as empty."""
    low = pc.utf8_lower(texts)
    plain, disguised = words(low, MARKS), words(low, INSIDE_MARKS, LOOKALIKE)
    n = np.diff(plain.first)
    insult, person = np.isin(plain.hashes, INSULT_NAMES), np.isin(plain.hashes, PERSON_NAMES)
    insults = counts(insult, plain.first)
    more = counts(np.isin(plain.hashes, learned), plain.first)
    hidden = np.maximum(counts(np.isin(disguised.hashes, INSULT_NAMES), disguised.first) - insults, 0)
    text = np.searchsorted(plain.first, np.arange(len(insult)), side="right")
    at, people = np.flatnonzero(insult), np.flatnonzero(person)
    close = np.zeros(len(insult), bool)
    if len(at) and len(people):
        right = np.searchsorted(people, at)
        for other in (people[np.minimum(right, len(people) - 1)], people[np.maximum(right - 1, 0)]):
            close[at] |= (abs(other - at) <= NEAR) & (text[other] == text[at])
    order = np.lexsort((plain.hashes[at], text[at]))
    kinds = np.zeros(len(insult), bool)
    value, where = plain.hashes[at][order], text[at][order]
    kinds[at[order]] = np.append(True, (value[1:] != value[:-1]) | (where[1:] != where[:-1])) if len(at) else True
    data, bounds = byte_column(texts)
    rate = [counts(table[data], bounds) / (n + 1) for table in (UPPER, SHOUTS, SYMBOLS)]
    return np.stack([insults, insults / (n + 1), more, more / (n + 1), counts(kinds, plain.first), hidden, hidden / (n + 1),
                     counts(close, plain.first), counts(person, plain.first) / (n + 1), np.log1p(n), *rate], axis=1)


def features(text: Column, learned: np.ndarray) -> Column:
    """`toxic_features` of a text column, as an array."""
    @F.arrow_udf("array<double>")
    def made(texts: pa.Array) -> pa.Array:
        table = by_slices(texts, lambda part: toxic_features(part, learned))
        return pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), table.shape[1]).cast(pa.list_(pa.float64()))
    return made(text)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insults, boosted trees and the calibration of their scores; without trees every text scores `share`."""

    learned: np.ndarray
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def scored(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """`docs` with `score`, 0 to 1, in place of the text."""
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.share)).drop(text)
        # The caller's columns travel in one struct, so that none clashes with those that the models add.
        kept = [c for c in docs.columns if c not in (text, "score")]
        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept], F.lit(0).alias("score")).alias("row"),
                           array_to_vector(features(F.col(text), self.learned)).alias("features"))
        raw = self.trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])
        # The calibration is a step function; a trace of the raw score keeps the order within a step.
        return self.calibration.transform(raw).select(
            *[F.col(f"row.`{c}`") for c in kept], (0.999 * F.col("calibrated") + 0.001 * F.col("raw")).alias("score"))


def train_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn insults from half of the rows labelled 1 (toxic) or 0, fit trees to most of the others and calibrate them
    on the rest, so that no step trusts what an earlier one has learned by heart.

    Rows with another label or none are left out. With rows of one label only, that label is every text's score;
    without rows it is 0.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).cast("int").alias("y"))
    part = F.pmod(F.xxhash64("text"), F.lit(8))
    learned = learned_insults(rows.where(part < 4))
    used = stage(rows.where(part >= 4).select(features(F.col("text"), learned).alias("x"), "y",
                                              (part == 7).alias("late"), F.xxhash64("text", F.lit(1)).alias("turn")),
                 "toxic-rows")
    n, share, lowest, highest = used.where("not late").agg(F.count(F.lit(1)), F.avg("y"), F.min("y"), F.max("y")).head()
    if not n or lowest == highest:
        overall = rows.agg(F.avg("y")).head()[0]
        return ToxicityModel(learned, overall or 0.0)
    used = used.withColumn("features", array_to_vector("x"))
    chosen = F.pmod("turn", F.lit(1 << 20)) < int(min(1.0, TRAINING_ROWS / n) * (1 << 20))
    trees = GBTClassifier(labelCol="y", maxIter=25, maxDepth=4, stepSize=0.2, seed=7, minInstancesPerNode=5).fit(
        used.where(~F.col("late") & chosen))
    raw = F.round(vector_to_array("probability")[1] * SCORE_STEPS) / SCORE_STEPS
    binned = (trees.transform(used.where("late")).groupBy(raw.alias("raw"), F.col("y").cast("double").alias("y"))
              .agg(F.count(F.lit(1)).cast("double").alias("rows")))
    # One row of each label at the ends keeps the curve defined where the calibration rows are few.
    ends = rows.sparkSession.createDataFrame([(0.0, 0.0, 1.0), (1.0, 1.0, 1.0)], "raw double, y double, rows double")
    curve = IsotonicRegression(featuresCol="raw", labelCol="y", weightCol="rows", predictionCol="calibrated").fit(
        binned.unionByName(ends))
    return ToxicityModel(learned, share, trees, curve)


def training_rows(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """`text` and `toxic` of about `most` labelled documents at random (all, if fewer) outside the held-out fold. As
    their number is bounded, the labels go to every task and no text is shuffled to meet them."""
    known = stage(training_labels(labels.where(F.col("toxic").isin(0, 1)), "toxic", 3, 1), "toxic-labels")
    taken = int(min(1.0, most / max(known.count(), 1)) * (1 << 30))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < taken)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("y").alias("toxic"))


def document_toxicity(spark: SparkSession, corpus: str) -> DataFrame:
    """Score every document for toxicity, from 0 to 1, and mark those at or above the threshold.

    A null text counts as empty; a null id is never held out and never learned from; repeated rows are scored each; an
    empty table gives an empty result.
    """
    docs = read_table(spark, corpus, "documents")
    model = train_toxicity(training_rows(docs, read_table(spark, corpus, "labels")))
    return (model.scored(docs.select("doc_id", "text"))
            .select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
