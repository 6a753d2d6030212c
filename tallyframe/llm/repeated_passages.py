"""Removal of passages that an earlier document already holds.

A word goes if it lies in a run of ``window`` words that also starts in a
document with a smaller id. To find such runs without hashing every position
of the corpus, anchors (shorter runs) are hashed only at the positions whose
remainder by a period lies in a difference cover: for any two positions, some
common shift moves both onto the cover. Two equal runs of ``window`` words
therefore share an anchor, wherever they stand. Full runs are then compared
only around shared anchors, by their hashes, with one minimum id per run, so a
passage found in a third of all documents makes no pairs.

Defined results: a null text has no words; a row without an id keeps its
whole text and removes nothing elsewhere; rows that repeat an id count as one
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import tables
from tallyframe.llm.words import NON_SPACE, in_slices, split, whole_windows, windows
from tallyframe.session import cut_lineage

#: Difference covers by period: each difference modulo the period occurs between two members.
COVERS = {1: (0,), 3: (0, 1), 7: (1, 2, 4), 13: (0, 1, 3, 9), 31: (1, 5, 11, 24, 25, 27),
          39: (0, 1, 2, 4, 13, 18, 33)}
#: The filter of repeated anchors has 2**FILTER_BITS bits (16 MB), whatever the size of the corpus. In a very large one
#: it lets more anchors pass, and loses none.
FILTER_BITS = 27
#: 64-bit words of the filter in one piece (256 KB).
PIECE = 1 << 15
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _plan(window: int) -> tuple[np.ndarray, int]:
    """Which remainders of a position carry an anchor, and the anchor's length in words."""
    period = max(p for p in COVERS if p <= max(1, 4 * window // 5))
    return np.isin(np.arange(period), COVERS[period]), window - period + 1


def _rows(values: np.ndarray, ids: pa.Array, text_of: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(text_of)), pa.array(values.view(np.int64)), pa.array(places.astype(np.int32))],
        ["id", "run", "place"])


def _pack(cells: pa.Table) -> pa.Table:
    """One piece of the filter as bytes, from its words that have a bit."""
    piece = np.zeros(PIECE, np.int64)
    at = cells["cell"].to_numpy()
    piece[at % PIECE] = cells["bits"].to_numpy()
    return pa.table({"piece": pa.array([at[0] // PIECE], pa.int64()), "bits": pa.array([piece.tobytes()], pa.binary())})


def _bits_of(runs: DataFrame) -> np.ndarray:
    """Bit filter over ``run``, built on the executors and collected in pieces of fixed size."""
    place = f"shiftrightunsigned(run, {64 - FILTER_BITS})"
    cells = runs.groupBy(F.expr(f"shiftright({place}, 6)").alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({place} & 63 as int))")).alias("bits"))
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    for piece, bits in cells.groupBy(F.expr(f"cell div {PIECE}")).applyInArrow(_pack, "piece long, bits binary").collect():
        out[piece * PIECE: (piece + 1) * PIECE] = np.frombuffer(bits, np.uint64)
    return out


def _anchors(window: int, repeated=None):
    """Anchors of all texts; with the filter ``repeated``, only those that may stand in several documents."""
    on_cover, length = _plan(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in in_slices(b, "text")):
            words = split(part["text"], NON_SPACE)
            at = whole_windows(words, length)
            text_of = words.text_of_word()[at]
            place = at - words.first[text_of]
            keep = on_cover[place % len(on_cover)]
            # 48 bits do to find candidates; full runs are compared by 64. The empty bytes come first, next to those
            # that neighbouring rows share, where shuffles compress them away.
            anchors = windows(words.hash, length)[at[keep]] & np.uint64(0xFFFFFFFFFFFF0000)
            text_of, place = text_of[keep], place[keep]
            if repeated is not None:
                bit = anchors >> np.uint64(64 - FILTER_BITS)
                passed = (repeated.value[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
                anchors, text_of, place = anchors[passed], text_of[passed], place[passed]
            yield _rows(anchors, part["id"], text_of, place)

    return run


def _marked(words, places: pa.Array, before: int, after: int) -> np.ndarray:
    """Words from ``before`` words before each listed place to ``after`` behind it, inside their text."""
    at, text_of = places.flatten().to_numpy(zero_copy_only=False), np.repeat(
        np.arange(len(places)), places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    low, high = words.first[text_of], words.first[text_of + 1]
    change = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(change, np.clip(low + at - before, low, high), 1)
    np.add.at(change, np.clip(low + at + after, low, high), -1)
    return np.cumsum(change[:-1]) > 0


def _full_runs(window: int):
    reach = window - _plan(window)[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = (b.filter(b["places"].is_valid()) for b in batches)
        for part in (s for b in near for s in in_slices(b, "text")):
            words = split(part["text"], NON_SPACE)
            at = whole_windows(words, window)
            at = at[_marked(words, part["places"], reach, 1)[at]]
            text_of = words.text_of_word()[at]
            yield _rows(windows(words.hash, window)[at], part["id"], text_of, at - words.first[text_of])

    return run


def _without_runs(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in in_slices(b, "text")):
            words = split(part["text"], NON_SPACE)
            size = np.repeat(np.diff(words.first), np.diff(words.first))
            copy = part["copy"].fill_null(False).to_numpy(zero_copy_only=False)[words.text_of_word()]
            gone = _marked(words, part["places"], 0, window) | copy & (size >= window)
            total, removed = np.diff(words.first), np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            # A removed word takes the space behind it along, up to the next word or the text's end.
            limit = words.text_begin[1:][words.text_of_word()]
            until = np.minimum(np.append(words.begin[1:], len(words.data)), limit)
            change = np.zeros(len(words.data) + 1, np.int8)
            change[words.begin[gone]] += 1
            np.subtract.at(change, until[gone], 1)
            kept = np.cumsum(change[:-1], dtype=np.int8) == 0
            offsets = np.concatenate([[0], np.cumsum(kept)])[words.text_begin]
            text = pa.LargeStringArray.from_buffers(
                len(part), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[kept]))
            yield pa.RecordBatch.from_arrays(
                [part["row"], pa.array(total), pa.array(removed.astype(np.int64)), text.cast(pa.string())],
                ["row", "n_words", "n_removed", "text"])

    return run


def _cut(docs: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """For each row of ``docs`` (as ``row``, without its text), ``n_words``, ``n_removed`` and the remaining ``text``."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.struct(*[c for c in docs.columns if c != text_col]).alias("row"))
    schema = tables.with_key(texts, "id", "run long, place int")

    def in_several(runs: DataFrame) -> DataFrame:
        return runs.groupBy("run").agg(F.min("id").alias("oldest"), F.max("id").alias("newest")).where("oldest < newest")

    def places(runs: DataFrame) -> DataFrame:
        return runs.groupBy("id").agg(F.collect_set("place").alias("places"))

    # An exact copy repeats the first document of its kind throughout, and needs no search.
    same = [F.xxhash64("text").alias("x"), F.crc32("text").alias("y"), F.octet_length("text").alias("z")]
    digests = texts.where("text is not null and id is not null").select("id", *same)
    firsts = digests.groupBy("x", "y", "z").agg(F.min("id").alias("oldest"), F.max("id").alias("newest")).where("oldest < newest")
    copies = digests.join(firsts, ["x", "y", "z"]).where("id > oldest").select("id", F.lit(True).alias("copy")).distinct()
    anchors = texts.select("id", "text").mapInArrow(_anchors(window), schema)
    repeated = cut_lineage(in_several(anchors).select("run"))
    bits = docs.sparkSession.sparkContext.broadcast(_bits_of(repeated))
    found = texts.select("id", "text").mapInArrow(_anchors(window, bits), schema)
    near = places(found.join(repeated, "run")).join(copies, "id", "left_anti")
    # An outer join, as below, so that Spark shuffles the texts once for both.
    full = texts.join(near, "id", "left").mapInArrow(_full_runs(window), schema)
    later = places(full.join(in_several(full), "run").where("id > oldest"))
    return texts.join(later.join(copies, "id", "full"), "id", "left").mapInArrow(
        _without_runs(window), tables.with_key(texts, "row", "n_words long, n_removed long, text string"))


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every passage of ``window`` words or more that starts in a document with a smaller id, too.

    Returns the id column, ``n_words``, ``n_removed`` and ``kept_text``, the
    text without the removed words. Words are runs of non-space characters,
    compared as they stand; repeats are judged on the input texts.
    """
    return _cut(docs.select(id_col, text_col), window, id_col, text_col).select(
        f"row.{id_col}", "n_words", "n_removed", F.col("text").alias("kept_text"))


def without_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with such passages cut from their texts; rows that lose all their words go."""
    found = _cut(docs, window, id_col, text_col).where("n_words = 0 or n_removed < n_words")
    return found.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def passage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document, how many of them repeat an earlier document, and a digest of the others."""
    found = remove_repeats(tables.read(spark, base_dir, "documents"))
    one_space = F.trim(F.regexp_replace("kept_text", WHITE_SPACE, " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(one_space, 256).alias("kept_sha256"))
