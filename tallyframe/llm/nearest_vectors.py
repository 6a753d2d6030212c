"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Vectors are scaled by the largest norm and get one more component that makes
them unit vectors; a nearest neighbour is then one with the largest inner
product. Each table hashes them by random Gaussian projections cut into cells.
For a query, the projections of a neighbour are normally distributed around the
shrunk projections of the query, which gives each bucket a chance to hold one.
Buckets are visited from the likeliest on, until their chances add up to the
wanted share. Inside a bucket a matrix product finds the candidates, which are
scored again exactly and merged over buckets and tables.

Equal vectors are searched for once, and only the smallest ids of each can be
among the nearest, so a vector that fills a third of the table stays cheap.

Defined results: vectors that are null or zero, hold a null or non-finite
component or differ from the usual length take no part. An id with several
vectors counts with the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from math import erf, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm import tables

TABLES = 2
#: Cell width, in standard deviations of a projection.
WIDTH = 2.0
#: Vectors in an average bucket, which sets the number of projections, and about the most vectors, and the most queries,
#: that one task compares. A visit costs a copy of the query and k candidates, so few large buckets are cheapest.
BUCKET, BLOCK = 30_000, 60_000
#: Share of true neighbours that the visited buckets of one table should hold.
WANTED = 0.8
#: Vectors from which the nearness of neighbours is estimated.
SAMPLE = 2000


@dataclass
class Hashing:
    """Projections and offsets of each table, the largest norm, and how near neighbours usually are."""

    factors: np.ndarray
    offsets: np.ndarray
    norm: float
    nearness: float

    def project(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Projections (table, vector, projection) in cell widths."""
        scaled = vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) if query else self.norm)
        rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(1, keepdims=True))) * (not query)
        return (np.hstack([scaled, rest]) @ self.factors + self.offsets) / WIDTH

    def probes(self, at: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, ...]]:
        """Buckets by falling chance to hold a neighbour of a query projected to ``at``."""
        mean = (self.nearness * (at * WIDTH - offsets) + offsets) / WIDTH
        spread = np.sqrt(1 - self.nearness ** 2) / WIDTH
        ranked = []
        for centre in mean.tolist():
            cells = range(int(np.floor(centre - 5 * spread)), int(np.floor(centre + 5 * spread)) + 1)
            upto = [erf((edge - centre) / spread / 2 ** 0.5) / 2 for edge in [*cells, cells[-1] + 1]]
            ranked.append(sorted(((b - a, cell) for a, b, cell in zip(upto, upto[1:], cells)), reverse=True))
        # Best first over the products: a place list is reached from one parent only, by its last non-zero place.
        queue, total = [(-float(np.prod([r[0][0] for r in ranked])), (0,) * len(ranked))], 0.0
        while queue and total < WANTED:
            chance, places = heappop(queue)
            total -= chance
            yield tuple(r[p][1] for r, p in zip(ranked, places))
            last = max((j for j, p in enumerate(places) if p), default=0)
            for j in range(last, len(places)):
                if places[j] + 1 < len(ranked[j]) and ranked[j][places[j]][0] > 0:
                    more = chance * ranked[j][places[j] + 1][0] / ranked[j][places[j]][0]
                    heappush(queue, (more, (*places[:j], places[j] + 1, *places[j + 1:])))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), len(flat) // max(1, len(column)))


def _bucketed(hashing: Hashing, queries: bool):
    """Each vector with its bucket in each table, or with all buckets that a query visits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows: list[tuple[int, str]] = []
            for table, projected in enumerate(hashing.project(_matrix(batch["vector"]), queries)):
                if queries:
                    rows += [(i, f"{table}:{bucket}") for i, at in enumerate(projected)
                             for bucket in hashing.probes(at, hashing.offsets[table, 0])]
                else:
                    rows += [(i, f"{table}:{tuple(cells)}") for i, cells in enumerate(np.floor(projected).astype(int).tolist())]
            which, bucket = zip(*rows)
            names = batch.schema.names
            picked = batch.take(pa.array(which))
            yield pa.RecordBatch.from_arrays([pa.array(bucket), *picked.columns], ["bucket", *names])

    return run


def _best_in_block(k: int):
    """The k best vectors of one block for each query that visits it."""
    def run(block: pa.Table) -> pa.Table:
        stored, asked = block.filter(block["key"].is_null()), block.filter(block["key"].is_valid())
        keys, found = asked["key"].combine_chunks(), []
        ids, vectors, queries = stored["id"].to_numpy(), *(_matrix(t["vector"].combine_chunks()) for t in (stored, asked))
        for low in range(0, len(queries) if len(ids) else 0, 64):
            for i, rough in enumerate(queries[low: low + 64] @ vectors.T, low):
                rough[~np.isfinite(rough)] = -np.inf
                least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
                near = np.flatnonzero((rough >= least - 1e-9 * max(1.0, abs(least))) & (rough > -np.inf))
                # Products in one sum order for all, so that equal vectors tie wherever they are met.
                score = (vectors[near] * queries[i]).sum(1)
                best = np.lexsort((ids[near], -score))[:k]
                found.append((np.full(len(best), i), ids[near][best], score[best]))
        query, vec_id, score = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
        return pa.table({"key": keys.take(pa.array(query)), "vec_id": pa.array(vec_id), "score": pa.array(score)})

    return run


def plan_hashing(vectors: DataFrame) -> Hashing | None:
    """Hash functions for a table of (id, vector); None if it is empty."""
    size = vectors.agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("square"),
                       F.max(F.size("vector")).alias("length")).first()
    if not size["n"]:
        return None
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"]
    norm = float(np.sqrt(size["square"])) * (1 + 1e-12)
    some = np.unique(np.stack(sample.to_numpy()).astype(np.float64), axis=0)
    some = np.random.default_rng(1).permutation(some)
    unit = some[:200] / np.linalg.norm(some[:200], axis=1, keepdims=True)
    near = unit @ some.T / norm
    np.fill_diagonal(near, -1)
    nearness = float(np.clip(np.median(near.max(1)), 0.05, 0.99))
    # A cell two standard deviations wide tells about 1.3 bits.
    projections = max(1, round(log2(max(2, size["n"] / BUCKET)) / 1.3))
    random = np.random.default_rng(64)
    return Hashing(random.normal(size=(TABLES, size["length"] + 1, projections)),
                   random.uniform(0, WIDTH, (TABLES, 1, projections)), norm, nearness)


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """For each query row, the k other rows with the largest inner product.

    Returns ``query_id``, ``rank`` (from 1, ties to the smaller id), ``vec_id``
    and ``score``. Ids are integers.
    """
    vector = F.col(vector_col)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    # Two hashes with different seeds stand for the vector.
    key = F.concat_ws(":", F.xxhash64(vector), F.xxhash64(F.lit(1), vector))
    valid = rows.where(F.col(id_col).isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)).select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector"), is_query.alias("is_query"), key.alias("key"))
    usual = valid.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("n"), F.count_if("is_query").alias("asked")).orderBy(F.desc("n"), "length").first()
    valid = valid.where(F.size("vector") == (usual["length"] if usual else 0))
    hashing = plan_hashing(valid)
    if hashing is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    kind = valid.schema["vector"].dataType.simpleString()
    # One more than k, since a query is no candidate of its own.
    smallest = F.dense_rank().over(Window.partitionBy("key").orderBy("id"))
    candidates = valid.select("key", "id", "vector").withColumn("copy", smallest).where(F.col("copy") <= k + 1).dropDuplicates(
        ["key", "id"])
    stored = candidates.select("id", "vector").mapInArrow(_bucketed(hashing, False), f"bucket string, id long, vector {kind}")
    asked = valid.where("is_query").select("key", "vector").dropDuplicates(["key"]).mapInArrow(
        _bucketed(hashing, True), f"bucket string, key string, vector {kind}")
    # Buckets are cut into blocks of vectors, and queries into parts; each block meets each part in one task.
    blocks = stored.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    parts = -(-usual["asked"] // BLOCK)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    stored = stored.join(blocks, "bucket").select(
        "bucket", F.pmod(F.xxhash64("id"), "blocks").alias("block"), each(F.lit(max(1, parts))).alias("part"), "id",
        F.lit(None).cast("string").alias("key"), "vector")
    asked = asked.join(blocks, "bucket").select(
        "bucket", each(F.col("blocks")).alias("block"), F.pmod(F.xxhash64("key"), F.lit(max(1, parts))).alias("part"),
        F.lit(None).cast("long").alias("id"), "key", "vector")
    found = stored.union(asked).groupBy("bucket", "block", "part").applyInArrow(
        _best_in_block(k + 1), "key string, vec_id long, score double")
    # Both tables may find a vector; its ranks are then equal.
    nearest = F.dense_rank().over(Window.partitionBy("key").orderBy(F.desc("score"), "vec_id"))
    found = found.withColumn("place", nearest).where(F.col("place") <= k + 1)
    matches = valid.where("is_query").select(F.col("id").alias("query_id"), "key").join(found, "key").where("vec_id != query_id")
    once = matches.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(tables.read(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
