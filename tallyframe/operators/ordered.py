"""Global ordered scan without a single-partition window.

A window without ``partitionBy`` moves every row into one task. Instead,
rows are cut into range buckets by sort key, numbered inside each bucket
with a partitioned window, and shifted by the running total of the
bucket sizes. Only the table of bucket sizes (one row per bucket) goes
through an unpartitioned window.

Every table takes this path, whatever its size. The number of buckets is
the session's number of shuffle partitions. Bucket boundaries come from a
hash sample of the sort keys of fixed size per bucket, so a recomputed task
sees the same boundaries and neither the sample nor the boundaries grow
with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

SAMPLES_PER_BUCKET = 64
STRIDE = 64


def _literal(value) -> Column:
    """A collected key (a Row, possibly nested) as a literal column."""
    if isinstance(value, tuple):
        return F.struct(*[_literal(v) for v in value])
    return F.lit(value)


def _bucket_expr(key: Column, boundaries: list, key_type: DataType) -> Column:
    """Number of boundaries at or below ``key`` (boundaries sorted).

    Two-level look-up: every STRIDE-th boundary first, then the one stretch
    of STRIDE boundaries the key falls in, so a row costs about
    len(boundaries) / STRIDE + STRIDE comparisons instead of
    len(boundaries).
    """
    if not boundaries:
        return F.lit(0)
    as_keys = ArrayType(key_type)
    fine = F.array(*[_literal(b) for b in boundaries]).cast(as_keys)
    coarse = F.array(*[_literal(b) for b in boundaries[::STRIDE]]).cast(as_keys)
    stretch = F.size(F.filter(coarse, lambda b: b <= key))
    start = (stretch - 1) * STRIDE + 1
    inside = F.size(F.filter(F.slice(fine, F.greatest(start, F.lit(1)), F.lit(STRIDE)), lambda b: b <= key))
    return F.when(stretch == 0, F.lit(0)).otherwise(start - 1 + inside)


def range_bucket(df: DataFrame, keys: Sequence[Column], buckets: int | None = None) -> tuple[Column, Column]:
    """The struct of ``keys`` and its range bucket, as columns of ``df``.

    ``buckets`` overrides the session's number of shuffle partitions.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)])
    keyed = df.select(key.alias("_key"))
    picked = keyed.orderBy(F.xxhash64("_key"), "_key").limit(buckets * SAMPLES_PER_BUCKET)
    sample = picked.orderBy("_key").collect()
    boundaries = {sample[i * len(sample) // buckets]["_key"] for i in range(1, buckets)} if sample else set()
    return key, _bucket_expr(key, sorted(boundaries), keyed.schema["_key"].dataType)


def ordered_position(df: DataFrame, keys: Sequence[Column], name: str = "position",
                     buckets: int | None = None) -> DataFrame:
    """Add a 0-based, gap-free position by ``keys`` ascending.

    ``keys`` must be non-null and together unique per row, so positions are
    repeatable. ``buckets`` overrides the number of range buckets.
    """
    key, bucket = range_bucket(df, keys, buckets)
    bucketed = df.withColumns({"_key": key, "_bucket": bucket})
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_offset"))
    inner = Window.partitionBy("_bucket").orderBy("_key")
    numbered = bucketed.withColumn("_rn", F.row_number().over(inner))
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .withColumn(name, (F.col("_offset") + F.col("_rn") - 1).cast("bigint"))
            .drop("_key", "_bucket", "_rn", "_offset"))


def running_totals(df: DataFrame, partition_cols: Sequence[str], order_col: str,
                   sum_cols: Sequence[str], chunk: Column, prefix: str = "cum_") -> DataFrame:
    """Running sums of ``sum_cols`` per ``partition_cols`` in ``order_col`` order
    (rows up to and including the current one).

    ``chunk`` must be a coarse, non-decreasing function of ``order_col`` (for
    example ``floor(order_col / 1000)``). The scan runs per (partition,
    chunk), and each chunk starts from the total of the earlier chunks,
    taken from a table with one row per chunk. A partition holding a third of
    all rows is thereby spread over many tasks.
    """
    parts = list(partition_cols)
    chunked = df.withColumn("_chunk", chunk)
    chunk_totals = chunked.groupBy(*parts, "_chunk").agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*parts).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = chunk_totals.select(
        *parts, "_chunk",
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    inner = Window.partitionBy(*parts, "_chunk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, 0)
    scanned = chunked.select(
        "*", *[F.sum(c).over(inner).alias(f"_i_{c}") for c in sum_cols])
    joined = scanned.join(offsets, [*parts, "_chunk"])
    return joined.select(
        *df.columns,
        *[(F.col(f"_o_{c}") + F.col(f"_i_{c}")).alias(f"{prefix}{c}") for c in sum_cols])


def carry_last(df: DataFrame, partition_cols: Sequence[str], order_col: str, value_col: str,
               chunk: Column, out_col: str, prev_col: str | None = None) -> DataFrame:
    """Carry the latest non-null ``value_col`` forward in ``order_col`` order.

    ``out_col`` is the last non-null value at or before each row (null if
    none); ``prev_col``, when given, is the same value as of the row before.
    Chunked like :func:`running_totals`, so no partition scan is unbounded.
    """
    parts = list(partition_cols)
    chunked = df.withColumn("_chunk", chunk)
    chunk_last = (chunked.where(F.col(value_col).isNotNull())
                  .groupBy(*parts, "_chunk")
                  .agg(F.max_by(value_col, order_col).alias("_last")))
    before = Window.partitionBy(*parts).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    incoming = chunk_last.select(*parts, "_chunk",
                                 F.last("_last", ignorenulls=True).over(before).alias("_in"))
    # Chunks without any value still need the carried value: take it from
    # the nearest earlier chunk that has one.
    all_chunks = chunked.select(*parts, "_chunk").distinct()
    chunk_state = (all_chunks.join(chunk_last, [*parts, "_chunk"], "left")
                   .join(incoming, [*parts, "_chunk"], "left"))
    upto = Window.partitionBy(*parts).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    chunk_state = chunk_state.select(
        *parts, "_chunk",
        F.coalesce(F.col("_in"), F.last("_last", ignorenulls=True).over(upto)).alias("_carry"))
    inner = Window.partitionBy(*parts, "_chunk").orderBy(order_col)
    upto_row = inner.rowsBetween(Window.unboundedPreceding, 0)
    upto_prev = inner.rowsBetween(Window.unboundedPreceding, -1)
    cols = ["*", F.last(value_col, ignorenulls=True).over(upto_row).alias("_own")]
    if prev_col:
        cols.append(F.last(value_col, ignorenulls=True).over(upto_prev).alias("_own_prev"))
    scanned = chunked.select(*cols).join(chunk_state, [*parts, "_chunk"])
    out = [*df.columns, F.coalesce("_own", "_carry").alias(out_col)]
    if prev_col:
        out.append(F.coalesce("_own_prev", "_carry").alias(prev_col))
    return scanned.select(*out)


def group_position(df: DataFrame, group_keys: Sequence[Column], order_keys: Sequence[Column],
                   name: str = "position", buckets: int | None = None) -> DataFrame:
    """0-based position inside each group by ``order_keys``.

    Runs one global ordered scan over (group, order) and subtracts each
    group's first position, so a group holding a third of all rows is still
    numbered by many tasks. Keys must be non-null and unique per row.
    """
    keyed = df.withColumn("_gkey", F.struct(*[k.alias(f"g{i}") for i, k in enumerate(group_keys)]))
    ranked = ordered_position(keyed, [F.col("_gkey"), *order_keys], name="_gpos",
                              buckets=buckets)
    starts = ranked.groupBy("_gkey").agg(F.min("_gpos").alias("_gstart"))
    return (ranked.join(starts, "_gkey")
            .withColumn(name, F.col("_gpos") - F.col("_gstart"))
            .drop("_gkey", "_gpos", "_gstart"))


def trailing_count(df: DataFrame, partition_cols: Sequence[str], micros: Column, width: int,
                   name: str) -> DataFrame:
    """Count the rows of the same partition whose time lies in (t - width, t],
    ties at t included, for every row at time t (``micros``, an integer).

    Rows are cut into width-wide buckets. A row's window covers the earlier
    part of its own bucket and the tail of the previous bucket, so each
    bucket is counted together with a shifted copy of the previous one. Both
    parts are growing frames, the second in descending time order, so the
    work is linear in the rows of a bucket.
    """
    parts = list(partition_cols)
    base = df.withColumn("_t", micros).withColumn("_b", F.floor(F.col("_t") / F.lit(width)))
    own = base.select(*parts, "_b", "_t", F.lit(True).alias("_own"), F.struct(*df.columns).alias("_row"))
    prev = base.select(*parts, (F.col("_b") + 1).alias("_b"), (F.col("_t") + F.lit(width)).alias("_t"),
                       F.lit(False).alias("_own"), F.lit(None).cast(own.schema["_row"].dataType).alias("_row"))
    bucket = Window.partitionBy(*parts, "_b")
    upto = bucket.orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    after = bucket.orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, -1)
    counted = own.unionByName(prev).select(
        "_own", "_row",
        (F.count_if(F.col("_own")).over(upto) + F.count_if(~F.col("_own")).over(after)).alias(name))
    return counted.where("_own").select("_row.*", F.col(name).cast("bigint"))


def trailing_totals(df: DataFrame, partition_cols: Sequence[str], time: str, sums: dict[str, tuple[str, int]], span: int,
                    chunk: str = "_chunk") -> DataFrame:
    """Add sums over the rows of the same partition whose ``time`` lies in [t - width, t), 0 without any.

    ``sums`` maps new column names to the column added up and the width. Time
    is cut into chunks of ``span``, numbered in the new column ``chunk``; rows
    that still count in a later chunk are copied there. A row raises the sums
    at its time and lowers each one where its window ends, so all windows come
    from one growing frame. Rows are dealt out once, by ``partition_cols`` and
    ``chunk``, and the result stays so.
    """
    parts, widths = list(partition_cols), sorted({width for _, width in sums.values()})
    chunk_of = lambda t: F.floor(t / span)
    at, here = F.col("_t"), F.col(chunk)
    copies = df.select("*", F.explode(F.sequence(chunk_of(F.col(time)), chunk_of(F.col(time) + widths[-1]))).alias(chunk)).select(
        *parts, chunk, F.col(time).alias("_t"), *[F.col(c).alias(f"_v_{c}") for c in sorted({c for c, _ in sums.values()})],
        F.when(chunk_of(F.col(time)) == here, F.struct(*[c for c in df.columns if c not in parts])).alias("_row")).repartition(*parts, chunk)
    start = F.struct(at.alias("_at"), F.lit(True).alias("_starts"), *[
        F.when(chunk_of(at + width) >= here, F.col(f"_v_{c}")).alias(name) for name, (c, width) in sums.items()])
    ends = [F.struct((at + w).alias("_at"), F.lit(False).alias("_starts"), *[
        F.when(F.lit(width == w), -F.col(f"_v_{c}")).alias(name) for name, (c, width) in sums.items()]) for w in widths]
    turns = F.filter(F.array(start, *ends), lambda turn: turn["_starts"] | (chunk_of(turn["_at"]) == here))
    timeline = copies.select(*parts, chunk, "_row", F.inline(turns)).withColumn("_row", F.when(F.col("_starts"), F.col("_row")))
    earlier = Window.partitionBy(*parts, chunk).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    totals = timeline.select(*parts, chunk, "_row", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in sums])
    return totals.where(F.col("_row").isNotNull()).select(
        *[c if c in parts else F.col("_row")[c].alias(c) for c in df.columns], *sums, chunk)


def before_chunks(df: DataFrame, partition_cols: Sequence[str], chunk: str, sums: dict[str, Column], last: Column, order: Column) -> DataFrame:
    """For each partition and ``chunk``, ``sums`` over the rows of all earlier chunks and ``_last``, the value ``last`` of
    their latest row by ``order``: one row per chunk, to start a scan of it from."""
    parts = list(partition_cols)
    per_chunk = df.groupBy(*parts, chunk).agg(*[F.sum(c).alias(name) for name, c in sums.items()], F.max_by(last, order).alias("_last"))
    before = Window.partitionBy(*parts).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    return per_chunk.select(*parts, chunk, *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in sums],
                            F.last("_last").over(before).alias("_last"))
