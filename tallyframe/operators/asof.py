"""Look-ups as of a point in time or next to a score, without pairing rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.ordered import carry_last, range_bucket, running_totals
from tallyframe.session import cut_lineage

MICROS_PER_DAY = 86_400_000_000


def members_so_far(sightings: DataFrame, probes: DataFrame, key: str, member: str, seen_at: Column, asked_at: Column,
                   name: str, chunk_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Add to each probe how many distinct members its key had been seen with by then, that time included.

    A member counts from its first sighting, so the count is a running total
    over first sightings, into which the probes are sorted by time. Times
    are in microseconds. Scans are cut into chunks of time: a key that holds
    a large share of all rows is spread over many tasks. Probes without a
    key get null.
    """
    firsts = sightings.where(F.col(key).isNotNull()).groupBy(key, member).agg(F.min(seen_at).alias("_t"))
    row = F.struct(*probes.columns)
    asked = probes.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), asked_at.alias("_t"), row.alias("_row"),
                                                        F.lit(0).alias("_new"))
    seen = firsts.select(F.col(key).alias("_key"), "_t", F.lit(None).cast(asked.schema["_row"].dataType).alias("_row"),
                         F.lit(1).alias("_new"))
    # Sightings sort before probes of the same time.
    timeline = seen.unionByName(asked).withColumn("_at", F.struct("_t", (1 - F.col("_new")).alias("probe")))
    counted = running_totals(timeline, ["_key"], "_at", ["_new"], F.floor(F.col("_t") / chunk_micros), prefix="_sum")
    found = counted.where(F.col("_row").isNotNull()).select("_row.*", F.col("_sum_new").cast("bigint").alias(name))
    keyless = probes.where(F.col(key).isNull()).withColumn(name, F.lit(None).cast("bigint"))
    return found.unionByName(keyless)


def values_in_window(uses: DataFrame, probes: DataFrame, keys: Sequence[str], value: str | Sequence[str], time: str, width: int,
                     name: str | Sequence[str], chunk: int = MICROS_PER_DAY) -> DataFrame:
    """Add to each probe the number of distinct values its keys used in the ``width`` before it (its own time excluded).

    With several ``value`` columns, each is counted under its own ``name``.
    A use keeps its value alive for ``width``; overlapping stretches of one
    value are joined, so each stretch raises the count once where it begins
    and lowers it once where it ends. No probe is paired with uses. Scans are
    cut into chunks of time, at least ``width`` long; a use that still counts
    in the next chunk is copied there, so all rows are dealt out once and
    then only sorted in place. ``time`` is an integer column of both frames;
    uses without a value don't count.
    """
    keys = list(keys)
    counted = dict(zip(*[[x] if isinstance(x, str) else list(x) for x in (name, value)]))
    chunk_of = lambda at: F.floor(at / max(chunk, width))
    at = F.col("_t")
    asked = probes.select(*keys, F.col(time).alias("_t"), F.struct(*probes.columns).alias("_row")).withColumn("_chunk", chunk_of(at))
    seen = uses.select(*keys, F.col(time).alias("_t"), *[F.col(c).alias(f"_value_{n}") for n, c in counted.items()]).select(
        "*", F.explode(F.sequence(chunk_of(at), chunk_of(at + width))).alias("_chunk"))
    rows = seen.unionByName(asked, allowMissingColumns=True).repartition(*keys, "_chunk")
    begins, ends = [], []
    for n in counted:
        same, used = Window.partitionBy(*keys, "_chunk", f"_value_{n}").orderBy("_t"), F.col(f"_value_{n}").isNotNull()
        rows = rows.withColumns({f"_before_{n}": at - F.lag("_t").over(same), f"_after_{n}": F.lead("_t").over(same) - at})
        alone = lambda gap: used & F.coalesce(F.col(gap) > width, F.lit(True))
        begins.append(alone(f"_before_{n}").cast("int").alias(n))
        ends.append((-alone(f"_after_{n}").cast("int")).alias(n))
    turns = F.array(F.struct(at.alias("_at"), *begins), F.struct((at + width).alias("_at"), *ends))
    matters = lambda turn: (chunk_of(turn["_at"]) <= F.col("_chunk")) & reduce(Column.__or__, [turn[n] != 0 for n in counted])
    steps = F.when(F.col("_row").isNotNull(), F.slice(turns, 1, 1)).otherwise(F.filter(turns, matters))
    earlier = Window.partitionBy(*keys, "_chunk").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    totals = rows.select(*keys, "_chunk", "_row", F.inline(steps)).select(
        "_row", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).cast("bigint").alias(n) for n in counted])
    return totals.where(F.col("_row").isNotNull()).select("_row.*", *counted)


def nearest_by_score(rows: DataFrame, donors: DataFrame, id_col: str, score_col: str) -> DataFrame:
    """Add to each row ``donor_id``, the donor with the nearest score, and their ``distance``; ties go to the lowest id.

    Rows and donors are sorted together once; the last donor below a row and
    the next one above it are carried to it from both sides, over range
    buckets of about equal size. Without a score or donors, both are null.
    """
    once = donors.where(F.col(score_col).isNotNull()).groupBy(F.col(score_col).cast("double").alias("_s")).agg(F.min(id_col).alias("_donor"))
    asked = rows.select(F.col(score_col).cast("double").alias("_s"), F.struct(*rows.columns).alias("_row"))
    both = cut_lineage(once.withColumn("_row", F.lit(None).cast(asked.schema["_row"].dataType)).unionByName(
        asked.where(F.col("_s").isNotNull()).withColumn("_donor", F.lit(None).cast(once.schema["_donor"].dataType))))
    _, bucket = range_bucket(both, [F.col("_s")])
    is_row = F.col("_row").isNotNull()
    sided = both.withColumns({"_bucket": bucket, "_up": F.struct("_s", is_row.alias("r")), "_down": F.struct((-F.col("_s")).alias("s"), is_row.alias("r")),
                              "_at": F.when(~is_row, F.struct("_s", "_donor"))})
    below = carry_last(sided, [], "_up", "_at", F.col("_bucket"), "_below").drop("_chunk")
    sides = carry_last(below, [], "_down", "_at", -F.col("_bucket"), "_above").where(is_row)
    choices = F.array(*[F.when(F.col(c).isNotNull(), F.struct(F.abs(F.col(c)["_s"] - F.col("_s")).alias("distance"), F.col(c)["_donor"].alias("donor_id")))
                        for c in ("_below", "_above")])
    found = sides.select("_row.*", F.array_min(choices).alias("_best")).select(*rows.columns, "_best.donor_id", "_best.distance")
    scoreless = rows.where(F.col(score_col).isNull()).select(
        "*", F.lit(None).cast(once.schema["_donor"].dataType).alias("donor_id"), F.lit(None).cast("double").alias("distance"))
    return found.unionByName(scoreless)
