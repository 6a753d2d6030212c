"""Language identification by bit-sliced Bloom filters of letter n-grams.

Training keeps the n-grams that are typical of each language and sets them in
one Bloom filter per language. The filters lie bit-sliced in one table: each
cell holds a mask with one bit for each language, so ANDing the cells of an
n-gram returns all languages that contain it. A text's language is the one with
the most n-grams, after taking off the share that the filter reports by chance.

Defined results: a null text or one without letters is ``und`` with score 0;
a text without any known n-gram gets the most frequent language with score 0;
rows that repeat an id are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm import tables
from tallyframe.llm.words import LOWER, in_slices, mix, utf8

#: Bytes in an n-gram.
GRAM = 4
#: Cells of the filter table and cells per n-gram; a cell has room for 64 languages.
TABLE_BITS, PROBES = 20, 3
#: Texts that training reads for each language, at about this number.
TRAINING_TEXTS = 3000
#: An n-gram is typical of a language if it makes up this share of its n-grams, and this part of its
#: largest share in any language.
MIN_SHARE, MIN_PART = 5e-6, 0.1
UNKNOWN = "und"
#: A text is foreign to a language that knows less than this part of the n-grams it knows of its own texts, and
#: so many standard deviations less; neighbouring n-grams share letters, so GRAM of them count as one.
FOREIGN_PART, FOREIGN_SPREAD = 0.4, 3

_LETTER = LOWER.copy()
_LETTER[:0x80] = 0x20
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = np.arange(0x61, 0x7B)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of the texts, and where each text's begin; other signs than letters count as a space."""
    data, begin = utf8(texts)
    # Spaces go before each text and behind the last, so no n-gram reaches into the next text.
    sizes = np.diff(begin)
    padded = np.full(len(data) + GRAM * (len(sizes) + 1), 0x20, np.uint8)
    first = begin[:-1] + GRAM * np.arange(len(sizes))
    padded[np.arange(len(data)) + GRAM * np.repeat(np.arange(1, len(sizes) + 1), sizes)] = _LETTER[data]
    grams = np.zeros(max(0, len(padded) - GRAM + 1), np.uint32)
    for k in range(GRAM):
        grams = grams << np.uint32(8) | padded[k: len(padded) - GRAM + 1 + k]
    kept = (grams & 0xFFFF) != 0x2020
    kept &= grams >> np.uint32(16) != 0x2020
    return grams[kept], np.concatenate([[0], np.cumsum(kept)])[np.minimum(first, len(kept))]


def _cells(grams: np.ndarray) -> Iterator[np.ndarray]:
    spread = mix(grams.astype(np.uint64))
    for k in range(PROBES):
        yield (spread >> np.uint64(k * TABLE_BITS)) & np.uint64((1 << TABLE_BITS) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (s for b in batches for s in in_slices(b, "text")):
        grams, begin = _grams(part["text"])
        code = np.repeat(part["code"].to_numpy().astype(np.uint64), np.diff(np.append(begin, len(grams))))
        keys, n = np.unique(code << np.uint64(32) | grams, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array((keys >> np.uint64(32)).astype(np.int32)), pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)),
             pa.array(n)], ["code", "gram", "n"])


def _has_letter(text: pa.Scalar) -> bool:
    return any(map(str.isalpha, text.as_py() or ""))


class LanguageFilters:
    """The filter table, its languages (most frequent first), the share of n-grams that each knows of its own texts
    and the chance of a false hit for each."""

    def __init__(self, languages: list[str], table: np.ndarray, own_share: np.ndarray):
        self.languages, self.table, self.own_share = languages, table, own_share
        filled = [np.count_nonzero(table >> np.uint64(k) & np.uint64(1)) / len(table) for k in range(len(languages))]
        self.false_hit = np.array(filled) ** PROBES

    def _hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many n-grams of each text (columns) each language knows, without false hits, and how many there are."""
        grams, begin = _grams(texts)
        total = np.diff(np.append(begin, len(grams)))
        masks = np.full(len(grams), ~np.uint64(0))
        for cells in _cells(grams):
            masks &= self.table[cells]
        hits = np.zeros((len(self.languages), len(texts)))
        filled = np.flatnonzero(total)
        for k in range(len(self.languages)):
            if len(filled):
                bits = (masks >> np.uint64(k)).astype(np.uint8) & np.uint8(1)
                hits[k, filled] = np.add.reduceat(bits, begin[filled], dtype=np.int64)
        return np.maximum(0, (hits - self.false_hit[:, None] * total) / (1 - self.false_hit[:, None])), total

    def familiar(self, texts: pa.Array) -> np.ndarray:
        """Whether each text has a letter and is not foreign to every language; with no language learned, letters suffice."""
        hits, total = self._hits(texts)
        least = FOREIGN_PART * self.own_share[:, None] * total
        least = least - FOREIGN_SPREAD * np.sqrt(GRAM * least * (1 - FOREIGN_PART * self.own_share[:, None]))
        known = (hits >= least).any(0) if self.languages else np.ones(len(texts), bool)
        return known & np.fromiter((_has_letter(t) for t in texts), bool, len(texts))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        hits, _ = self._hits(texts)
        best = hits.argmax(0) if len(hits) else np.zeros(len(texts), int)
        ranked = np.sort(np.vstack([np.zeros((2, len(texts))), hits]), 0)
        score = ranked[-1] / np.maximum(ranked[-1] + ranked[-2], 1e-9)
        names = []
        for i, k in enumerate(best):
            # Signs beyond ASCII make n-grams, too, so every text is searched for a letter.
            lettered = bool(self.languages) and _has_letter(texts[i])
            names.append(self.languages[k] if lettered else UNKNOWN)
            score[i] *= lettered
        return names, score


def train_filters(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageFilters:
    """Learn the filters from the rows with a language, at most 64 languages.

    Reads about TRAINING_TEXTS texts of each language, picked by a hash of the
    text.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang is not null and text is not null")
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    if not sizes:
        return LanguageFilters([], np.zeros(1 << TABLE_BITS, np.uint64), np.zeros(0))
    if len(sizes) > 64:
        raise ValueError("the filter masks have room for 64 languages")
    languages = [row["lang"] for row in sizes]
    plan = docs.sparkSession.createDataFrame(
        [(row["lang"], k, TRAINING_TEXTS / row["count"]) for k, row in enumerate(sizes)],
        "lang string, code int, part double")
    picked = known.join(F.broadcast(plan), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("part") * 1_000_000)
    counts = picked.select("code", "text").mapInArrow(_count, "code int, gram long, n long").groupBy(
        "code", "gram").agg(F.sum("n").alias("n"))
    share = counts.join(F.broadcast(counts.groupBy("code").agg(F.sum("n").alias("total"))), "code").select(
        "code", "gram", (F.col("n") / F.col("total")).alias("share"))
    typical = share.withColumn("most", F.max("share").over(Window.partitionBy("gram"))).where(
        (F.col("share") >= MIN_SHARE) & (F.col("share") >= MIN_PART * F.col("most")))
    table = np.zeros(1 << TABLE_BITS, np.uint64)
    # At most 1 / MIN_SHARE n-grams of a language are typical.
    rows = typical.select("code", "gram", "share").toPandas()
    for cells in _cells(rows["gram"].to_numpy(np.uint32)):
        np.bitwise_or.at(table, cells, np.uint64(1) << rows["code"].to_numpy(np.uint64))
    return LanguageFilters(languages, table, np.bincount(rows["code"], rows["share"], len(languages)))


def identify(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every text: the id column, ``lang_pred`` and ``score`` (0 to 1, the lead over the next language)."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in in_slices(b, "text")):
            names, score = shared.value.predict(part["text"])
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(names, pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    return texts.mapInArrow(run, tables.with_key(texts, "id", "lang_pred string, score double")).withColumnRenamed("id", id_col)


def with_language(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has letters and may be in one of the learned languages, unchanged.

    If no language was learned, every text with a letter stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in in_slices(b, text_col)):
            yield part.filter(pa.array(shared.value.familiar(part[text_col])))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """Whether a document is kept from training, for an honest measure of accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, by filters trained on four fifths of them."""
    docs = tables.read(spark, base_dir, "documents")
    found = identify(docs, train_filters(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
