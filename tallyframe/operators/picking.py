"""Pick one row per key by an order, with partial (map-side) aggregation.

``min_by``/``max_by`` over a struct keep one candidate per key in every
map task before the shuffle, so a key holding a third of all rows moves
one row per task instead of all of its rows, unlike a ``row_number``
window that shuffles and sorts every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(items):
    return [F.col(c) if isinstance(c, str) else c for c in items]


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
             highest: bool = False, carry: Sequence[str] | None = None,
             extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the row with the lowest (or highest) ``order``.

    ``order`` expressions are compared left to right; make them non-null
    (or add an ``isNotNull`` flag in front) when nulls must rank in a
    particular place. ``carry`` names the columns to keep (default: all
    other columns). ``extra_aggs`` are computed over the whole group.
    """
    carry = [c for c in (carry if carry is not None else df.columns) if c not in keys]
    payload = F.struct(*[F.col(c) for c in carry]) if carry else F.lit(None)
    ordering = F.struct(*_cols(order))
    chooser = F.max_by if highest else F.min_by
    out = df.groupBy(*keys).agg(chooser(payload, ordering).alias("_picked"), *extra_aggs)
    extra_names = [c for c in out.columns if c not in keys and c != "_picked"]
    return out.select(*keys, *[F.col("_picked")[c].alias(c) for c in carry], *extra_names)
