"""Near-duplicate documents by MinHash, with every link confirmed on full shingle sets.

1. Each document's set of word shingles gets many universal hash minima, cut
   into bands. Documents with equal sets are one class from here on, and its
   smallest id stands for it.
2. Classes that share a band fall into one bucket. Each is compared with the
   bucket's smallest id only, so a bucket of n makes n - 1 pairs.
3. Where a bucket still holds several components, the documents outside its
   largest component are compared with all others of the bucket. These
   comparisons run in blocks inside the tasks: pairs never become rows.
4. Components come from alternating large-star and small-star steps.

With 25 bands of 5 minima, a pair of similarity 0.8 shares no bucket with a
chance of 1 in 20,000, and a more similar one still more rarely.

Defined results: a text with fewer words than a shingle has its whole word
sequence as its one shingle; a null or wordless text has an empty set and no
links; a row without an id has no links and is kept. Ids should be unique: of
rows that repeat one with different texts, either text may decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import tables
from tallyframe.llm.components import connected_components
from tallyframe.llm.words import NON_SPACE, in_slices, mix, split, windows
from tallyframe.session import cut_lineage

BANDS, MINIMA = 25, 5
_RANDOM = np.random.default_rng(80)
FACTOR = _RANDOM.integers(0, 2**63, BANDS * MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFT = _RANDOM.integers(0, 2**64, BANDS * MINIMA, dtype=np.uint64)
WEIGHT = _RANDOM.integers(0, 2**63, (1, MINIMA), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Values hashed at a time, so that they stay in a core's cache.
CHUNK = 1 << 15
#: Most documents on either side of a comparison block.
BLOCK = 1000


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles."""
    words = split(texts, NON_SPACE, lower=True)
    runs, out = windows(words.hash, size), []
    for low, high in zip(words.first[:-1], words.first[1:]):
        whole = 0 < high - low < size
        out.append(windows(words.hash[low:high], high - low) if whole else np.unique(runs[low: max(low, high - size + 1)]))
    return out


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row of hash minima for each non-empty set."""
    out, done = np.empty((len(sets), len(FACTOR)), np.uint64), 0
    sizes = np.cumsum([len(s) for s in sets])
    while done < len(sets):
        upto = max(done + 1, np.searchsorted(sizes, (sizes[done - 1] if done else 0) + CHUNK))
        values = np.concatenate(sets[done:upto])
        starts = np.cumsum([0, *map(len, sets[done:upto - 1])])
        scratch = np.empty_like(values)
        for k, (factor, shift) in enumerate(zip(FACTOR, SHIFT)):
            np.multiply(values, factor, out=scratch)
            scratch += shift
            out[done:upto, k] = np.minimum.reduceat(scratch, starts)
        done = upto
    return out


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in in_slices(b, "text")):
            sets = shingle_sets(part["text"], size)
            counts = np.array([len(s) for s in sets])
            filled = [s for s in sets if len(s)]
            signature = minima(filled).reshape(-1, BANDS, MINIMA)
            band = mix((signature * WEIGHT).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            first, last = np.zeros(len(sets), np.int64), np.zeros(len(sets), np.int64)
            first[counts > 0] = [mix(s).sum(dtype=np.uint64).view(np.int64) for s in filled]
            last[counts > 0] = [mix(s + np.uint64(1)).sum(dtype=np.uint64).view(np.int64) for s in filled]
            offsets = np.concatenate([[0], np.cumsum(counts > 0) * BANDS]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(counts.astype(np.int64)), pa.array(first), pa.array(last),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(band.reshape(-1).view(np.int64)))],
                ["id", "n_shingles", "sum1", "sum2", "bands"])

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in in_slices(b, "text")):
            sets = [s.tobytes() for s in shingle_sets(part["text"], size)]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(sets, pa.binary())], ["id", "shingles"])

    return run


def _alike(shared, size, other, percent):
    return 100 * shared >= percent * (size + other - shared)


def _confirm(percent: int):
    """Pairs of documents with both sets: those similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["set_a"], batch["set_b"]):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                keep.append(100 * min(len(a), len(b)) >= percent * max(len(a), len(b)) and bool(
                    _alike(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _compare_block(percent: int, kind: pa.DataType):
    """One block of a bucket: a link from each probe to each other component that holds a similar document."""
    def run(block: pa.Table) -> pa.Table:
        rows = block.to_pydict()
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        members = [i for i, probe in enumerate(rows["probe"]) if not probe]
        probes = [i for i, probe in enumerate(rows["probe"]) if probe]
        links = []
        if members and probes:
            sizes = np.array([len(sets[i]) for i in members])
            known, place = np.unique(np.concatenate([sets[i] for i in members]), return_inverse=True)
            starts = np.cumsum([0, *sizes[:-1]])
            for p in probes:
                hit = np.zeros(len(known), bool)
                at = np.minimum(np.searchsorted(known, sets[p]), len(known) - 1)
                hit[at[known[at] == sets[p]]] = True
                shared = np.add.reduceat(hit[place], starts, dtype=np.int64)
                found = {}
                for k in np.flatnonzero(_alike(shared, len(sets[p]), sizes, percent)):
                    if rows["component"][members[k]] != rows["component"][p]:
                        found.setdefault(rows["component"][members[k]], rows["id"][members[k]])
                links += [(rows["id"][p], other) for other in found.values()]
        return pa.table({"a": pa.array([a for a, _ in links], kind), "b": pa.array([b for _, b in links], kind)})

    return run


def _cross_links(buckets: DataFrame, component: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different components that share a bucket, in blocks of bounded size."""
    placed = buckets.join(component, F.col("id") == F.col("node"), "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component"))
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    # Buckets of two were settled by the comparison with the smallest id.
    mixed = parts.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                        F.sum("n").alias("total"), F.max("n").alias("n_main"),
                                        F.count("*").alias("n_components")).where("n_components > 1 and total > 2")
    mixed = mixed.withColumn("member_blocks", F.ceil(F.col("total") / BLOCK)).withColumn(
        "probe_blocks", F.ceil((F.col("total") - F.col("n_main")) / BLOCK))
    rows = placed.join(mixed, "bucket")
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    columns = ["bucket", "id", "component"]
    members = rows.select(*columns, F.lit(False).alias("probe"), own("member_blocks").alias("m"),
                          every("probe_blocks").alias("p"))
    probes = rows.where("component != main").select(*columns, F.lit(True).alias("probe"), own("probe_blocks").alias("p"),
                                                    every("member_blocks").alias("m"))
    kind = buckets.schema["id"].dataType.simpleString()
    arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    return members.unionByName(probes).join(sets, "id").groupBy("bucket", "m", "p").applyInArrow(
        _compare_block(percent, arrow), f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns the id column, ``n_shingles``, ``component_id`` (the smallest id
    reachable over such links) and ``kept`` (whether that is the row's own).
    Words are runs of non-space characters, with A-Z lower-cased.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketches = cut_lineage(texts.mapInArrow(
        _sketch(shingle_words), f"id {kind}, n_shingles long, sum1 long, sum2 long, bands array<long>"))
    same = ["n_shingles", "sum1", "sum2"]
    classes = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first_id"))
    firsts = sketches.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi")
    buckets = firsts.select(F.explode("bands").alias("bucket"), "id").distinct()
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    buckets = cut_lineage(buckets.join(shared, "bucket").select("bucket", "id", "b"))
    pairs = buckets.where("id != b").select(F.col("id").alias("a"), "b").distinct()
    sets = cut_lineage(texts.join(buckets.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]).mapInArrow(
        _sets(shingle_words), f"id {kind}, shingles binary"))
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    links = cut_lineage(both.select("a", "b", "set_a", "set_b").mapInArrow(_confirm(percent), f"a {kind}, b {kind}"))
    more = _cross_links(buckets, connected_components(links), sets, percent)
    component = connected_components(links.union(more))
    out = (sketches.join(classes, same, "left").join(component, F.col("first_id") == F.col("node"), "left")
           .select(F.col("id").alias(id_col), "n_shingles",
                   F.when(F.col("id").isNotNull(), F.coalesce("component", "first_id", "id")).alias("component_id")))
    return out.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by pairs of neighbouring words."""
    return near_duplicates(tables.read(spark, base_dir, "documents"), shingle_words=2)
