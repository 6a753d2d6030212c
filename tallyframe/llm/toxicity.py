"""Toxic passages and documents by maximum-scoring segments.

Words are scored by their log-odds between toxic and clean labelled documents,
smoothed by a Dirichlet prior; beginnings of words count as well, so inflected
forms are covered. Words with high and significant odds score high and all
others a little below zero. A linear scan finds every maximal segment of a text. Scores
are log-likelihood ratios, so a clean text of n words is expected to hold about
n * exp(-S) segments that score S or more; only segments expected less than once
count. A logistic curve turns their summed significance into a probability.

Defined results: a null or wordless text has no passages and the lowest score;
without both toxic and clean training rows every score is 0; rows that repeat an
id are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import tables
from tallyframe.llm.words import LETTERS_DIGITS, LOWER, Words, in_slices, mix, split

#: Labelled documents of each label that the model is fitted on, at most.
TRAINING_DOCS = 20_000
#: Weight of the prior, in documents.
PRIOR = 100.0
#: Standard deviations by which a word's log-odds must exceed 0, and the least log-odds of a toxic word. With many
#: labels, ordinary words that are a little more frequent in toxic documents are significant, too.
SIGNIFICANT, LEAST_ODDS = 4.0, 1.5
#: Other words cost at least so many times what toxic words earn, on average, in clean documents: only if the sum falls
#: there do high-scoring segments stay rare.
FALL = 2.0
#: Lengths in bytes of the word beginnings that are scored beside whole words.
BEGINNINGS = (4, 5, 6)


def _features(words: Words) -> np.ndarray:
    """One row for each word: the word and its beginnings; 0 where it is too short."""
    out = np.zeros((len(words.hash), 1 + len(BEGINNINGS)), np.uint64)
    out[:, 0] = words.hash
    packed, length = np.zeros(len(words.hash), np.uint64), words.end - words.begin
    padded = np.concatenate([LOWER[words.data], np.zeros(max(BEGINNINGS), np.uint8)])
    for k in range(max(BEGINNINGS)):
        packed = packed << np.uint64(8) | padded[words.begin + k]
        if k + 1 in BEGINNINGS:
            out[:, 1 + BEGINNINGS.index(k + 1)] = np.where(length > k, mix(packed + np.uint64(k + 1)), np.uint64(0))
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label that hold a feature; feature 0 counts words."""
    for part in (s for b in batches for s in in_slices(b, "text")):
        words = split(part["text"], LETTERS_DIGITS, lower=True)
        features, toxic = _features(words), part["toxic"].to_numpy(zero_copy_only=False)
        for label in (0, 1):
            found = [np.unique(features[low:high]) for low, high, x in zip(words.first[:-1], words.first[1:], toxic) if x == label]
            values, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            n_words = int(np.diff(words.first)[toxic == label].sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array([0, *values[values != 0].view(np.int64)], pa.int64()), pa.array([n_words, *n[values != 0]], pa.int64()),
                 pa.array(np.full(1 + np.count_nonzero(values), label, np.int32))], ["feature", "n", "toxic"])


def maximal_segments(places: np.ndarray, scores: np.ndarray, gap_cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, end word, score), in linear time.

    Words at ``places`` have positive ``scores``; every other word costs
    ``gap_cost``. Each segment remembers the total before and after it; a new
    one absorbs those back to the last that began at a lower total, if that
    ended at a lower total, too.
    """
    kept: list[list] = []
    total, last = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        total -= gap_cost * (place - last - 1)
        segment = [place, place + 1, total, total + score]
        total, last = total + score, place
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= segment[2]:
                j -= 1
            if j < 0 or kept[j][3] >= segment[3]:
                break
            segment = [kept[j][0], segment[1], kept[j][2], segment[3]]
            del kept[j:]
        kept.append(segment)
    return [(first, end, after - before) for first, end, before, after in kept]


@dataclass
class ToxicityModel:
    """Log-odds of significant features (sorted), the cost of other words, and the logistic curve."""

    features: np.ndarray
    odds: np.ndarray
    gap_cost: float
    intercept: float = 0.0
    slope: float = 0.0

    def passages(self, texts: pa.Array) -> list[list[tuple[int, int, float]]]:
        """Significant segments of each text, scored by what exceeds the score expected once by chance."""
        words, out = split(texts, LETTERS_DIGITS, lower=True), [[] for _ in range(len(texts))]
        if not len(self.features) or not len(words.hash):
            return out
        found = _features(words)
        at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        score = np.where(self.features[at] == found, self.odds[at], 0.0).max(1)
        hit = np.flatnonzero(score)
        text_of = words.text_of_word()[hit]
        for i in np.unique(text_of):
            own = hit[text_of == i] if len(hit) < 1000 else hit[np.searchsorted(text_of, i): np.searchsorted(text_of, i, "right")]
            low, high = words.first[i], words.first[i + 1]
            by_chance = float(np.log(high - low))
            out[i] = [(first, end, s - by_chance) for first, end, s in maximal_segments(own - low, score[own], self.gap_cost)
                      if s > by_chance]
        return out

    def probability(self, significance: np.ndarray) -> np.ndarray:
        if not self.slope:
            return np.zeros(len(significance))
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * np.log1p(significance), -30, 30)))


def _scored(docs: DataFrame, model: ToxicityModel, others: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in in_slices(b, "text")):
            found = shared.value.passages(part["text"])
            significance = np.array([sum(s for *_, s in x) for x in found], float)
            rows = [[{"first_word": a, "end_word": b, "score": s} for a, b, s in x] for x in found]
            yield pa.RecordBatch.from_arrays(
                [*(part[c] for c in others), pa.array(significance), pa.array(shared.value.probability(significance)),
                 pa.array(rows, pa.list_(kind))], [*others, "significance", "score", "passages"])

    schema = "".join(f"{c} {docs.schema[c].dataType.simpleString()}, " for c in others)
    return docs.select(*others, "text").mapInArrow(
        run, schema + "significance double, score double, "
                      "passages array<struct<first_word: long, end_word: long, score: double>>")


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton's method, with a light ridge for separable rows."""
    design, weights = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (y - p) - 0.1 * weights
        weights += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), gradient)
    return float(weights[0]), float(weights[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> ToxicityModel:
    """Fit word odds and the logistic curve on at most TRAINING_DOCS documents of each label."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id is not null")
    some = lambda label: known.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCS)
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(some(0).union(some(1))), "id")
    per_label = {row["toxic"]: row["n"] for row in picked.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    clean, toxic = per_label.get(0, 0), per_label.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    counts = picked.select("text", "toxic").mapInArrow(_count, "feature long, n long, toxic int").groupBy("feature").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("in_toxic"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("in_clean"))
    prior = PRIOR * (F.col("in_toxic") + F.col("in_clean")) / (clean + toxic)
    odds = lambda n, docs_: F.log((F.col(n) + prior) / (docs_ + PRIOR - F.col(n) - prior))
    scored = counts.where("feature != 0").withColumn("odds", odds("in_toxic", toxic) - odds("in_clean", clean)).withColumn(
        "spread", F.sqrt(1 / (F.col("in_toxic") + prior) + 1 / (F.col("in_clean") + prior)))
    # A feature needs several toxic documents to pass, so their bounded number bounds the model.
    telling = F.col("odds") > F.greatest(SIGNIFICANT * F.col("spread"), F.lit(LEAST_ODDS))
    kept = scored.where(telling).select("feature", "odds", "in_toxic", "in_clean").toPandas()
    n_words = counts.where("feature = 0").first()
    features = kept["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(features)
    share = min(0.5, max(1, kept["in_toxic"].sum()) / (1 + len(BEGINNINGS)) / max(1, n_words["in_toxic"]))
    earned = float((kept["odds"].astype(float) * kept["in_clean"]).sum()) / max(1, n_words["in_clean"])
    model = ToxicityModel(features[order], kept["odds"].to_numpy(float)[order], max(-float(np.log1p(-share)), FALL * earned))
    sample = _scored(picked, model, ["toxic"]).select("toxic", "significance").toPandas()
    model.intercept, model.slope = _logistic(np.log1p(sample["significance"].to_numpy()), sample["toxic"].to_numpy(float))
    return model


def find_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text: the id column, ``significance``, ``score`` (probability) and its toxic ``passages`` in words."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return _scored(texts, model, ["id"]).withColumnRenamed("id", id_col)


def held_out() -> Column:
    """Whether a document's label is kept from training, for an honest measure."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model trained on three quarters of the labels."""
    docs = tables.read(spark, base_dir, "documents")
    model = train_toxicity(docs, tables.read(spark, base_dir, "labels").where(~held_out()))
    return find_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages")
