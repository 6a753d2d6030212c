"""Sharding on a consistent-hash ring with bounded loads.

Rows and the virtual nodes of the shards are hashed onto a ring. A row belongs
to the next virtual node clockwise; where that shard is full, the row goes on
clockwise to the first shard with room. The shards' room adds up to the number
of rows, so row counts differ by one at most, while most rows stay where the
plain ring puts them when rows or shards are added.

The ring is cut into a fixed number of cells. Only the cells' row counts reach
the driver, which settles who takes which stretch of a cell; each row then finds
its place by its rank inside its cell.

Defined results: a null text has no bytes; rows that repeat an id are placed
one by one; rows without an id share one cell.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm import tables

#: Cells of the ring: a rank is counted inside one cell, and at most so many counts are collected.
CELL_BITS = 14
VIRTUAL_NODES = 128


def ring_owners(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[int]:
    """Shard that owns each cell: the one whose virtual node comes next clockwise."""
    nodes = sorted((int.from_bytes(hashlib.sha256(f"{shard}/{k}".encode()).digest()[:8]) >> (64 - CELL_BITS), shard)
                   for shard in range(shards) for k in range(virtual_nodes))
    owners, k = [], 0
    for cell in range(1 << CELL_BITS):
        while k < len(nodes) and nodes[k][0] < cell:
            k += 1
        owners.append(nodes[k % len(nodes)][1])
    return owners


def share_out(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Stretches (cell, first rank, end rank, shard, first slot) that place every row of every cell."""
    owners, total = ring_owners(shards), sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, stretches, over = [0] * shards, [], []

    def take(cell: int, low: int, shard: int) -> int:
        high = min(counts[cell], low + room[shard] - used[shard])
        if high > low:
            stretches.append((cell, low, high, shard, used[shard]))
            used[shard] += high - low
        return high

    for cell in sorted(counts):
        if (low := take(cell, 0, owners[cell])) < counts[cell]:
            over.append((cell, low))
    for cell, low in over:
        at = cell
        while low < counts[cell]:
            at = (at + 1) % len(owners)
            low = take(cell, low, owners[at])
    return stretches


def assign_shards(rows: DataFrame, shards: int, id_col: str = "doc_id") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's gapless place in its shard, from 0."""
    place = F.xxhash64(F.lit("ring"), id_col)
    placed = rows.select(F.struct("*").alias("row"), place.alias("place"),
                         F.shiftrightunsigned(place, 64 - CELL_BITS).alias("cell"))
    counts = dict(rows.groupBy(F.shiftrightunsigned(place, 64 - CELL_BITS)).count().collect())
    stretches = rows.sparkSession.createDataFrame(
        share_out(counts, shards), "cell long, low long, high long, shard int, first_slot long")
    ranked = placed.withColumn("rank", F.row_number().over(
        Window.partitionBy("cell").orderBy("place", F.col(f"row.{id_col}"))) - 1)
    # A stretch ends with its cell or with a full shard, so there are at most 2**CELL_BITS + shards of them.
    joined = ranked.join(F.broadcast(stretches), "cell").where("rank >= low and rank < high")
    return joined.select("row.*", "shard", (F.col("first_slot") + F.col("rank") - F.col("low")).alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place every document in one of 24 shards with row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = tables.read(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"))
    return assign_shards(docs, 24).withColumn("grown_shard", F.lit(None).cast("int"))
