"""Documents that hold passages of benchmark items.

A window is a run of ``window`` item words (a shorter item is one window). A
document contains a window only if it contains every shingle of it, so it is
enough to look each window up by one shingle, the one that is rarest in the
documents. Documents offer the places of such shingles with the words around
them; the join on the shingle then checks that the window fits inside the
document at that place, and that all its words are equal.

The documents are scanned against a bit filter of fixed size, not against the
benchmark itself, so a large benchmark costs more candidates and loses none.

Defined results: a null text has no words; an item without words has no window;
a row without an id is reported as clean. Ids should be unique: rows that repeat
one with different texts each report the hits of all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import tables
from tallyframe.llm.words import LETTERS_DIGITS, in_slices, split, windows
from tallyframe.session import cut_lineage

SHINGLE = 3
#: The filter has 2**FILTER_BITS bits (4 MB), whatever the size of the benchmark.
FILTER_BITS = 25


def _item_windows(window: int):
    """Every shingle of every item window: where it stands in the window, and the window's words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split(batch["text"], LETTERS_DIGITS, lower=True)
            rows = []
            for i, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
                length = min(window, high - low)
                size = min(SHINGLE, length)
                shingles = windows(words.hash[low:high], size).view(np.int64) if length else []
                for start in range(high - low - length + 1 if length else 0):
                    run_words = words.hash[low + start: low + start + length].view(np.int64)
                    rows += [(i, int(shingles[start + k]), k, run_words) for k in range(length - size + 1)]
            item, shingle, place, run_words = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(item, pa.int64())), pa.array(shingle, pa.int64()), pa.array(place, pa.int32()),
                 pa.array(run_words, pa.list_(pa.int64()))], ["item", "shingle", "place", "window"])

    return run


def _filter_of(shingles: DataFrame) -> np.ndarray:
    """Bit filter over the shingles; its 64-bit words are built on the executors."""
    bit = F.shiftrightunsigned("shingle", 64 - FILTER_BITS)
    cells = shingles.groupBy(F.shiftright(bit, 6).alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(shingle, {64 - FILTER_BITS}) & 63 as int))")))
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for cell, bits in cells.collect():
        out[cell] = bits
    return out.view(np.uint64)


def _found(words, sizes: list[int], bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and hashes of the shingles that pass the filter, for each shingle size."""
    ends = np.repeat(words.first[1:], np.diff(words.first))
    for size in sizes:
        runs = windows(words.hash, size)
        bit = runs >> np.uint64(64 - FILTER_BITS)
        passed = np.flatnonzero(bits[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1))
        passed = passed[passed + size <= ends[passed]]
        yield passed, runs[passed]


def _count(sizes: list[int], shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in in_slices(b, "text")):
            words = split(part["text"], LETTERS_DIGITS, lower=True)
            shingle, n = np.unique(np.concatenate([h for _, h in _found(words, sizes, shared.value)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingle.view(np.int64)), pa.array(n)], ["shingle", "n"])

    return run


def _scan(sizes: list[int], window: int, shared):
    """Word count of each document, and its places of looked-up shingles with the words around them."""
    kind = pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("before", pa.int32()), ("around", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in in_slices(b, "text")):
            words = split(part["text"], LETTERS_DIGITS, lower=True)
            text_of, hashes = words.text_of_word(), words.hash.view(np.int64)
            places: list[list] = [[] for _ in range(len(part))]
            for at, shingles in _found(words, sizes, shared.value):
                for k, shingle in zip(at.tolist(), shingles.view(np.int64).tolist()):
                    doc = text_of[k]
                    low, high = max(words.first[doc], k - window + 1), min(words.first[doc + 1], k + window)
                    places[doc].append({"shingle": shingle, "at": k - words.first[doc], "before": k - low,
                                        "around": hashes[low:high]})
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(np.diff(words.first)), pa.array(places, pa.list_(kind))], ["id", "n_words", "places"])

    return run


def _covered(spans: Column) -> Column:
    """Number of words in the union of (start, end) spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    step = lambda s, x: F.struct((s.n + F.greatest(F.lit(0), x.end - F.greatest(x.start, s.upto))).alias("n"),
                                 F.greatest(s.upto, x.end).alias("upto"))
    return F.aggregate(F.sort_array(spans), start, step, lambda s: s.n)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 13, min_percent: int = 5,
                       id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Find the benchmark items whose windows occur in each document.

    Returns the id column, ``n_words``, ``n_hit`` (words inside occurrences),
    ``items`` (ids of the items found, sorted as strings) and
    ``contaminated``: whether hits make up ``min_percent`` of the words.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = items.select(F.col(item_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    shingles = cut_lineage(known.where("id is not null").mapInArrow(
        _item_windows(window), "item string, shingle long, place int, window array<long>"))
    sizes = list(range(1, SHINGLE + 1))
    broadcast = docs.sparkSession.sparkContext.broadcast
    counts = texts.mapInArrow(_count(sizes, broadcast(_filter_of(shingles))), "shingle long, n long").groupBy(
        "shingle").agg(F.sum("n").alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place"))
    lookup = cut_lineage(shingles.join(counts, "shingle", "left").groupBy("window").agg(
        rarest.alias("rarest"), F.collect_set("item").alias("items")).select("rarest.shingle", "rarest.place", "window", "items"))
    kind = texts.schema["id"].dataType.simpleString()
    scanned = cut_lineage(texts.mapInArrow(
        _scan(sizes, window, broadcast(_filter_of(lookup))),
        f"id {kind}, n_words long, places array<struct<shingle: long, at: long, before: int, around: array<long>>>"))
    offered = scanned.select("id", F.inline("places"))
    found = offered.join(lookup, "shingle").where("before >= place").where(
        F.slice("around", F.col("before") - F.col("place") + 1, F.size("window")) == F.col("window"))
    start = F.col("at") - F.col("place")
    hits = found.groupBy("id").agg(
        F.collect_set(F.struct(start.alias("start"), (start + F.size("window")).alias("end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    n_hit = F.coalesce(_covered(F.col("spans")), F.lit(0).cast("long"))
    out = scanned.select("id", "n_words").join(hits, "id", "left").select(
        F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words")))


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark hits of every document, with a digest of the items found."""
    found = find_contamination(tables.read(spark, base_dir, "documents"), tables.read(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
