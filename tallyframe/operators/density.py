"""Exact density-based clustering (DBSCAN, Ester et al. 1996) on a grid.

Points go into cells of diameter eps (side eps / sqrt(d)), so two points of
one cell are always neighbours. The nearest and farthest distance from a
point to the box of a nearby cell bound how many of that cell's points are
its neighbours; distances between single points are only taken where the
bounds cannot decide, which is at the edges of clusters. Inside a dense
region, cores and links follow from cell counts and box distances alone,
so the work there grows with the number of points, not with the square of
the density.

All neighbour look-ups are equi-joins on cell keys; connected components
are found by min-label propagation, with the lineage cut every round.
"""

from __future__ import annotations

import itertools
import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.session import cut_lineage

MAX_ROUNDS = 200
# Relative slack on squared distances for the box tests, far above the
# rounding error of a cell key, so a box test never disagrees with the
# point-to-point distance it stands in for.
SLACK = 1e-9


def _dist2(a: Sequence[Column], b: Sequence[Column]) -> Column:
    return reduce(operator.add, [(x - y) ** 2 for x, y in zip(a, b)])


def _box_dist2(xs: Sequence[Column], cell: Column, side: float):
    """Squared nearest and farthest distance from a point to a cell's box."""
    near, far = [], []
    for i, x in enumerate(xs):
        lo = cell.getItem(i) * F.lit(side) - x
        hi = lo + F.lit(side)
        near.append(F.greatest(lo, -hi, F.lit(0.0)) ** 2)
        far.append(F.greatest(F.abs(lo), F.abs(hi)) ** 2)
    return reduce(operator.add, near), reduce(operator.add, far)


def _offsets_column(offsets: list[tuple[int, ...]]) -> Column:
    return F.explode(F.array(*[F.array(*[F.lit(v) for v in o]) for o in offsets]))


def _shift(cell: str, off: str) -> Column:
    return F.zip_with(cell, off, lambda a, b: a + b)


def components(nodes: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Smallest node reachable from each node, as (node, label).

    ``nodes`` has one column ``node`` (a bigint); ``edges`` has (a, b)
    between nodes and is taken in both directions. Every label is itself a
    node, so each round takes the smallest label among the neighbours and
    then the label of that label (pointer jumping), which needs far fewer
    rounds than the diameter of the graph.
    """
    both = cut_lineage(edges.select("a", "b").unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = nodes.select("node", F.col("node").alias("label"))
    for _ in range(max_rounds):
        incoming = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                    .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("_nl")))
        hooked = labels.join(incoming, "node", "left").select(
            "node", F.col("label").alias("_old"), F.least("label", F.coalesce("_nl", "label")).alias("_hook"))
        jumped = hooked.join(labels.select(F.col("node").alias("_hook"), F.col("label").alias("_via")),
                             "_hook", "left")
        updated = cut_lineage(jumped.select(
            "node", F.least("_hook", F.coalesce("_via", "_hook")).alias("label"), "_old"))
        labels = updated.drop("_old")
        if updated.where(F.col("label") != F.col("_old")).limit(1).count() == 0:
            return labels
    raise RuntimeError("connected components did not converge")


def density_clusters(points: DataFrame, id_col: str, cols: Sequence[str], eps: float,
                     min_pts: int, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """DBSCAN labels per point: (id_col, cluster_id, is_core).

    Neighbours are points within Euclidean distance <= eps, the point
    itself included; a core point has at least ``min_pts`` of them. Core
    points within eps of each other share a cluster, transitively, whose id
    is its lowest core id. A non-core point within eps of a core point takes
    the lowest such cluster id; otherwise, and for points with a missing
    coordinate, cluster_id is null.
    """
    d = len(cols)
    side = eps / math.sqrt(d) * (1 - SLACK)
    reach = math.ceil(eps / side)
    eps2 = eps * eps
    full_cut, none_cut = eps2 * (1 - SLACK), eps2 * (1 + SLACK)
    xs = [F.col(f"x{i}") for i in range(d)]
    qs = [F.col(f"q{i}") for i in range(d)]

    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    pts = cut_lineage(points.where(known).select(
        F.col(id_col).alias("id"), *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)],
        F.array(*[F.floor(F.col(c).cast("double") / F.lit(side)) for c in cols]).alias("cell")))
    cells = cut_lineage(pts.groupBy("cell").agg(F.count(F.lit(1)).alias("n")))
    others = pts.select(F.col("id").alias("q"), *[F.col(f"x{i}").alias(f"q{i}") for i in range(d)],
                        F.col("cell").alias("ncell"))

    # Cores. A cell with at least min_pts points makes all of them core. For
    # the other points, whole cells in reach give a lower and an upper bound
    # on the neighbour count; single distances settle the rest.
    around_offsets = [o for o in itertools.product(range(-reach, reach + 1), repeat=d)
                      if sum((max(abs(v) - 1, 0) * side) ** 2 for v in o) <= none_cut]
    sparse = pts.join(cells.where(F.col("n") < min_pts), "cell", "left_semi")
    near2, far2 = _box_dist2(xs, F.col("ncell"), side)
    around = cut_lineage(
        sparse.select("id", *xs, "cell", _offsets_column(around_offsets).alias("off"))
        .select("id", *xs, _shift("cell", "off").alias("ncell"))
        .join(cells.select(F.col("cell").alias("ncell"), "n"), "ncell")
        .select("id", *xs, "ncell", "n", near2.alias("near2"), far2.alias("far2"))
        .where(F.col("near2") <= F.lit(none_cut))
        .withColumn("full", F.col("far2") <= F.lit(full_cut)))
    bounds = around.groupBy("id").agg(
        F.sum(F.when(F.col("full"), F.col("n")).otherwise(0)).alias("lower"),
        F.sum("n").alias("upper"))
    undecided = bounds.where((F.col("lower") < min_pts) & (F.col("upper") >= min_pts))
    extra = (around.where(~F.col("full")).join(undecided, "id", "left_semi")
             .join(others, "ncell").where(_dist2(xs, qs) <= F.lit(eps2))
             .groupBy("id").agg(F.count(F.lit(1)).alias("extra")))
    sparse_core = (bounds.join(extra, "id", "left")
                   .where(F.col("lower") + F.coalesce("extra", F.lit(0)) >= min_pts).select("id"))
    dense_core = pts.join(cells.where(F.col("n") >= min_pts), "cell", "left_semi").select("id")
    core_pts = cut_lineage(pts.join(dense_core.unionByName(sparse_core), "id", "left_semi"))

    # Links, first pass: cell B is linked to cell A without any pair when a
    # core point of A lies within eps of all of B's box.
    cell_labels = cut_lineage(core_pts.groupBy(F.col("cell").alias("node"))
                              .agg(F.min("id").alias("label")))
    witness_offsets = [o for o in itertools.product(range(-reach, reach + 1), repeat=d)
                       if any(o) and sum((abs(v) * side) ** 2 if v else (side / 2) ** 2 for v in o)
                       <= full_cut]
    # A cell is named by its lowest core id, so component labels are ids.
    reach_far = (core_pts.select(*xs, "cell", _offsets_column(witness_offsets).alias("off"))
                 .select(*xs, F.col("cell").alias("a"), _shift("cell", "off").alias("ncell"))
                 .where(_box_dist2(xs, F.col("ncell"), side)[1] <= F.lit(full_cut))
                 .select("a", F.col("ncell").alias("b")).distinct()
                 .join(cell_labels.select(F.col("node").alias("a"), F.col("label").alias("la")), "a")
                 .join(cell_labels.select(F.col("node").alias("b"), F.col("label").alias("lb")), "b")
                 .select(F.col("la").alias("a"), F.col("lb").alias("b")))
    first = cut_lineage(
        cell_labels.join(components(cell_labels.select(F.col("label").alias("node")), reach_far, max_rounds)
                         .select(F.col("node").alias("_id"), F.col("label").alias("_comp")),
                         F.col("label") == F.col("_id"))
        .select("node", F.col("_comp").alias("label")))

    # Links, second pass: only cells within reach that the first pass left
    # in different components need distances between their core points.
    half = [o for o in around_offsets if any(o) and next(v for v in o if v) > 0]
    pairs = (first.select(F.col("node").alias("a"), F.col("label").alias("la"),
                          _offsets_column(half).alias("off"))
             .select("a", "la", _shift("a", "off").alias("b"))
             .join(first.select(F.col("node").alias("b"), F.col("label").alias("lb")), "b")
             .where(F.col("la") != F.col("lb")))
    pairs = cut_lineage(pairs)
    left = (pairs.join(core_pts.select(F.col("cell").alias("a"), *xs), "a")
            .where(_box_dist2(xs, F.col("b"), side)[0] <= F.lit(none_cut)))
    right = (pairs.select("a", "b").join(
        core_pts.select(F.col("cell").alias("b"), *[F.col(f"x{i}").alias(f"q{i}") for i in range(d)]), "b")
        .where(_box_dist2(qs, F.col("a"), side)[0] <= F.lit(none_cut)))
    linked = (left.join(right, ["a", "b"]).where(_dist2(xs, qs) <= F.lit(eps2))
              .select(F.col("la").alias("a"), F.col("lb").alias("b")).distinct())
    groups = first.select(F.col("label").alias("node")).distinct()
    second = components(groups, linked, max_rounds)
    final = cut_lineage(first.join(second.select(F.col("node").alias("label"), F.col("label").alias("cluster")),
                                   "label").select(F.col("node").alias("cell"), "cluster"))

    core_cluster = core_pts.join(final, "cell").select("id", F.col("cluster").alias("core_id"))

    # Border points are sparse, non-core points: the lowest cluster among
    # cells wholly within eps, then partly covered cells whose cluster could
    # be lower, checked point by point.
    hits = (around.join(core_cluster.select("id"), "id", "left_anti")
            .join(final.select(F.col("cell").alias("ncell"), "cluster"), "ncell"))
    by_box = hits.where("full").groupBy("id").agg(F.min("cluster").alias("by_box"))
    cores_at = core_pts.join(final, "cell").select(
        F.col("cell").alias("ncell"), "cluster", *[F.col(f"x{i}").alias(f"q{i}") for i in range(d)])
    by_point = (hits.where(~F.col("full")).join(by_box, "id", "left")
                .where(F.col("by_box").isNull() | (F.col("cluster") < F.col("by_box")))
                .select("id", *xs, "ncell", "cluster")
                .join(cores_at, ["ncell", "cluster"]).where(_dist2(xs, qs) <= F.lit(eps2))
                .groupBy("id").agg(F.min("cluster").alias("by_point")))
    border = (by_box.join(by_point, "id", "full")
              .select("id", F.least("by_box", "by_point").alias("border_id")))

    return (points.select(F.col(id_col).alias("id"))
            .join(core_cluster, "id", "left").join(border, "id", "left")
            .select(F.col("id").alias(id_col),
                    F.coalesce("core_id", "border_id").cast("bigint").alias("cluster_id"),
                    F.col("core_id").isNotNull().alias("is_core")))
