"""Merkle manifest of a dataset, with a proof for every row.

Each row is a leaf. The leaves of a source form a tree, and the roots of the
sources form one tree above them. Nodes carry the interval of leaf ranks that
they cover: a node's parent is found by the bucket of ranks that the parent's
level covers, and must contain the node's interval; what is left of the parent's
interval are the node's siblings. A bucket holds at most FAN nodes, so no join or
group grows with a source. Texts are read once, and only digests are shuffled.

Defined results: null ids and null sources sort first; rows that repeat an id are
leaves of their own, ordered by digest; an empty table has no rows and no root.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import tables
from tallyframe.operators.ordered import ordered_position
from tallyframe.session import cut_lineage

#: Children of a node.
FAN = 16
_PATH = "array<struct<left: string, right: string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each as its number of bytes, a colon and itself; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(nodes: Column) -> Column:
    return F.concat_ws("", F.transform(nodes, lambda x: x["digest"]))


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes that cover ``width`` leaves each, over those nodes that are no root yet."""
    child = F.struct("low", "high", "digest")
    return (nodes.where("high - low < n").groupBy("tree", "n", F.expr(f"low div {width}").alias("bucket"))
            .agg(F.sort_array(F.collect_list(child)).alias("children"))
            .select("tree", "n", F.element_at("children", 1)["low"].alias("low"), F.element_at("children", -1)["high"].alias("high"),
                    F.sha2(_joined(F.col("children")), 256).alias("digest"), "children"))


def build_levels(leaves: DataFrame) -> list[DataFrame]:
    """Levels of all trees from the leaves up.

    ``leaves`` has ``tree``, its number of leaves ``n``, the rank interval
    ``low`` and ``high``, and ``digest``.
    """
    levels, width, most = [leaves], 1, leaves.agg(F.max("n")).first()[0] or 0
    while width < most:
        width *= FAN
        levels.append(cut_lineage(_parents(levels[-1], width)))
    return levels


def roots_of(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of each tree's root."""
    roots = [level.where("high - low = n").select("tree", "digest") for level in levels]
    out = roots[0]
    for more in roots[1:]:
        out = out.union(more)
    return out


def with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``path``: the siblings left and right of the leaf and of each ancestor.

    ``above`` has the path of each tree's root, and may have more columns, which the leaves take over.
    """
    more, parents = [c for c in above.columns if c != "tree"], None
    for depth in reversed(range(len(levels))):
        nodes = levels[depth]
        own = nodes.columns
        attached = nodes.where("high - low = n").join(above, "tree").select(*own, *more)
        if parents is not None:
            width = FAN ** (depth + 1)
            holder = parents.select("tree", F.expr(f"low div {width}").alias("bucket"), F.col("low").alias("from"),
                                    F.col("high").alias("upto"), F.col("children").alias("family"), *more)
            nested = nodes.where("high - low < n").withColumn("bucket", F.expr(f"low div {width}")).join(
                holder, ["tree", "bucket"]).where("from <= low and high <= upto")
            siblings = F.struct(_joined(F.filter("family", lambda x: x["high"] <= F.col("low"))).alias("left"),
                                _joined(F.filter("family", lambda x: x["low"] >= F.col("high"))).alias("right"))
            path = F.concat(F.array(siblings), "path").alias("path")
            attached = nested.select(*own, *[path if c == "path" else c for c in more]).union(attached)
        parents = attached
    return parents


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, digest, lambda below, x: F.sha2(F.concat(x["left"], below, x["right"]), 256))


def merkle_manifest(rows: DataFrame, fields: Sequence[str], id_col: str = "doc_id", source_col: str = "source",
                    seen: dict[str, Column] | None = None) -> DataFrame:
    """Prove every row against the root of the whole dataset.

    ``fields`` are hashed into the leaf. ``seen`` gives fields as they are found
    when the manifest is checked, where they may differ from what it was built
    on. Returns the id column, ``leaf``, ``subroot`` (of the source), ``root``,
    ``path``, ``folded_root`` (from the row as seen) and ``verified``.
    """
    seen = seen or {}
    digests = rows.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), row_digest([F.col(f) for f in fields]).alias("digest"),
        row_digest([seen.get(f, F.col(f)) for f in fields]).alias("found"))
    nulls_first = lambda c: F.struct(F.col(c).isNotNull().alias("known"), F.coalesce(c, F.lit(0 if c == "id" else "").cast(
        digests.schema[c].dataType)).alias("value"))
    placed = cut_lineage(ordered_position(digests, [nulls_first("source"), nulls_first("id"), F.col("digest")]))
    # A source is known by the place of its first leaf, which also orders the sources.
    sources = placed.groupBy("source").agg(F.min("position").alias("tree"), F.count("*").alias("n"))
    leaves = cut_lineage(placed.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", "n", (F.col("position") - F.col("tree")).alias("low"), (F.col("position") - F.col("tree") + 1).alias("high"),
        "digest", "id", "found"))
    levels = build_levels(leaves)
    subroots = ordered_position(roots_of(levels), [F.col("tree")])
    n_sources = F.lit(subroots.count()).cast("long")
    top = build_levels(cut_lineage(subroots.select(
        F.lit(0).cast("long").alias("tree"), n_sources.alias("n"), F.col("position").alias("low"),
        (F.col("position") + 1).alias("high"), "digest", F.col("tree").alias("source_tree"))))
    root = roots_of(top).first()
    start = rows.sparkSession.createDataFrame([(0, [])], f"tree long, path {_PATH}")
    above = with_paths(top, start).select(F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"), "path")
    proven = with_paths(levels, cut_lineage(above)).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", F.lit(root and root["digest"]).alias("root"), "path",
        fold(F.col("found"), F.col("path")).alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def manifest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every document against the manifest after the texts of a fifth of them were put into lower case."""
    docs = tables.read(spark, base_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    text = F.when(changed, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    proven = merkle_manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], seen={"text": text})
    siblings = F.concat_ws("", F.transform("path", lambda x: F.concat(x["left"], x["right"])))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")
