"""Product codes of vectors, with exact integer codebooks and pivot bounds.

Vectors are cut into parts, and each part is coded by the nearest entry of its
codebook. The distances of every part to a few fixed pivots are measured once and
stored. In each round, the entries' distances to the same pivots bound the
distance of a part to each entry from below (triangle inequality), so entries are
tried in the order of their bounds and only until the next bound exceeds the best
distance found. Distances that decide are exact integers.

Executors only return sums for each codebook entry, whose number is fixed.

Defined results: vectors that are null, hold a null or non-finite component, or
differ from the most frequent length take no part, nor do those with a component
beyond LARGEST, whose distances would not fit 64 bits. Rows that repeat an id are
coded one by one. With fewer vectors than entries, the codebooks are smaller. A
length that the parts don't divide is filled up with zeros.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import tables
from tallyframe.session import cut_lineage

#: Integer steps in one unit of a component.
SCALE = 256
#: Largest component that takes part.
LARGEST = 2.0 ** 18
#: Pivots of each part.
PIVOTS = 6
#: Vectors that are compared at once.
BLOCK = 4096


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def pick_pivots(entries: np.ndarray) -> np.ndarray:
    """Entries (entry, component) that lie far apart: each has the largest summed distance to those before it."""
    picked, total = [0], np.zeros(len(entries))
    while len(picked) < min(PIVOTS, len(entries)):
        total += np.sqrt(_squares(entries, entries[picked[-1]]))
        total[picked] = -1
        picked.append(int(total.argmax()))
    return entries[picked]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part, ties to the lower index, and its squared distance.

    ``to_pivots`` (part, pivot) may be rounded to single precision; the bounds allow for that.
    """
    apart = np.sqrt(_squares(entries[:, None], pivots[None]))
    bound = np.zeros((len(parts), len(entries)))
    for k in range(len(pivots)):
        own, theirs = to_pivots[:, k, None].astype(float), apart[None, :, k]
        np.maximum(bound, np.abs(own - theirs) - 1e-6 * (own + theirs), out=bound)
    bound **= 2
    order = np.argsort(bound, axis=1)
    bound = np.take_along_axis(bound, order, 1)
    best, least = order[:, 0].copy(), _squares(parts, entries[order[:, 0]])
    open_rows = np.arange(len(parts))
    for k in range(1, len(entries)):
        open_rows = open_rows[bound[open_rows, k] <= least[open_rows]]
        if not len(open_rows):
            break
        tried = order[open_rows, k]
        distance = _squares(parts[open_rows], entries[tried])
        better = (distance < least[open_rows]) | (distance == least[open_rows]) & (tried < best[open_rows])
        rows = open_rows[better]
        best[rows], least[rows] = tried[better], distance[better]
    return best, least


@dataclass
class Codebooks:
    """Integer ``entries`` (part, entry, component) and the fixed ``pivots`` (part, pivot, component)."""

    entries: np.ndarray
    pivots: np.ndarray

    def measure(self, parts: np.ndarray) -> np.ndarray:
        """Distances of the parts (vector, part, component) to their pivots."""
        return np.sqrt(_squares(parts[:, :, None], self.pivots[None])).astype(np.float32)

    def assign(self, parts: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of every part (vector, part)."""
        found = [nearest_entries(parts[:, p], to_pivots[:, p], self.entries[p], self.pivots[p]) for p in range(parts.shape[1])]
        return np.stack([best for best, _ in found], 1), np.stack([least for _, least in found], 1)

    def digest(self) -> str:
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _integers(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as integers, cut into parts."""
    whole = np.floor(vectors.astype(float) * SCALE).astype(np.int64)
    return np.pad(whole, [(0, 0), (0, -whole.shape[1] % parts)]).reshape(len(whole), parts, -1)


def _matrix(column: pa.Array, *shape: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), *shape)


def _measured(batch: pa.RecordBatch, books: Codebooks) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Blocks of a stored batch with their parts and distances to the pivots."""
    for low in range(0, len(batch), BLOCK):
        block = batch.slice(low, BLOCK)
        yield block, _matrix(block["parts"], len(books.entries), books.entries.shape[2]), _matrix(
            block["to_pivots"], *books.pivots.shape[:2])


def _store(books: Codebooks, others: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), BLOCK):
                block = batch.slice(low, BLOCK)
                parts = _integers(_matrix(block["vector"], -1), len(books.entries))
                lists = [pa.array(list(x.reshape(len(parts), -1))) for x in (parts, books.measure(parts))]
                yield pa.RecordBatch.from_arrays([*(block[c] for c in others), *lists], [*others, "parts", "to_pivots"])

    return run


def _sums(books: Codebooks):
    """Number and sum of the parts nearest to each entry, once for each task."""
    n_parts, n_entries, length = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts * n_entries, 1 + length), np.int64)
        for batch in batches:
            for _, parts, to_pivots in _measured(batch, books):
                slot = books.assign(parts, to_pivots)[0] + np.arange(n_parts) * n_entries
                np.add.at(sums, slot.ravel(), np.insert(parts, 0, 1, axis=2).reshape(-1, 1 + length))
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, sums[used].T)],
                                         ["slot", *(f"s{k}" for k in range(1 + length))])

    return run


def _encode(books: Codebooks, others: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, parts, to_pivots in _measured(batch, books):
                best, least = books.assign(parts, to_pivots)
                yield pa.RecordBatch.from_arrays(
                    [*(block[c] for c in others), pa.array(list(best.astype(np.int32))), pa.array(least.sum(1))],
                    [*others, "codes", "error"])

    return run


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> tuple[DataFrame, Codebooks | None]:
    """Code every vector by the entries nearest to its parts.

    The codebooks start as the parts of the vectors with the smallest ids; each
    round assigns all parts and moves every used entry to the floor of their mean.
    Returns the other columns with ``codes`` (an entry for each part) and
    ``error`` (summed squared distances, in integer steps), and the codebooks.
    """
    others = [c for c in vectors.columns if c != vector_col]
    inner = {c: f"c{k}" for k, c in enumerate(others)}
    sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    named = vectors.select(*[F.col(c).alias(inner[c]) for c in others], F.col(vector_col).alias("vector")).where(sound)
    usual = named.where("size(vector) > 0").groupBy(F.size("vector").alias("length")).count().orderBy(
        F.desc("count"), F.desc("length")).first()
    schema = "".join(f"{inner[c]} {vectors.schema[c].dataType.simpleString()}, " for c in others)
    restore = [F.col(inner[c]).alias(c) for c in others]
    if usual is None:
        return vectors.limit(0).select(*others, F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), None
    kept = named.where(F.size("vector") == usual["length"])
    first = kept.orderBy(inner[id_col], "vector").limit(entries).select("vector").collect()
    start = _integers(np.array([row["vector"] for row in first]), parts).transpose(1, 0, 2)
    books = Codebooks(start.copy(), np.stack([pick_pivots(part) for part in start]))
    stored = cut_lineage(kept.mapInArrow(_store(books, list(inner.values())), schema + "parts array<long>, to_pivots array<float>"))
    columns = [f"s{k}" for k in range(1 + start.shape[2])]
    for _ in range(rounds):
        sums = stored.select("parts", "to_pivots").mapInArrow(_sums(books), "slot long, " + ", ".join(f"{c} long" for c in columns))
        moved = books.entries.copy().reshape(-1, start.shape[2])
        for slot, count, *total in sums.groupBy("slot").agg(*[F.sum(c) for c in columns]).collect():
            moved[slot] = np.array(total) // count
        books = Codebooks(moved.reshape(start.shape), books.pivots)
    coded = stored.mapInArrow(_encode(books, list(inner.values())), schema + "codes array<int>, error long")
    return coded.select(*restore, "codes", "error"), books


def code_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code of every embedding, its error, the summed error of its label, and a digest of the codebooks."""
    coded, books = compress_vectors(tables.read(spark, base_dir, "embeddings"))
    digits = F.lower(F.concat_ws("", F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0"))))
    coded = cut_lineage(coded.select("vec_id", "label", digits.alias("code"), "error"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books and books.digest()).alias("codebooks_sha256"))
