"""A Merkle manifest of a table: one digest for each row, one root for the whole table, and for
every row the path of sibling digests that leads from its own digest to the root.

Whoever holds the root can check any row by itself: digest the row again with ``record_digest``,
fold the result along the row's path with ``folded``, and compare. Rows form one tree for each
value of a group column, and the roots of these trees form the tree above them. In a tree, every
``fanout`` consecutive nodes, or what is left of them at the end, become the node above them.

Each level is one join of its nodes with themselves: a node's place gives its siblings' places,
so siblings find each other by equal keys however many rows a group has. The first node of each
run then emits the node above. Paths come back down by the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescout.llm.common import stored

PATH_TYPE = "array<struct<before:string,after:string>>"


def record_digest(*columns: Column) -> Column:
    """SHA-256 (lower-case hex) of a record: for each value its length in bytes, a colon and the
    value as text; a dash for null. The lengths keep values apart, so no two records that differ
    are written alike."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        for text in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a row's digest and its path of siblings lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the row's own level upwards."""
    return F.sha2(F.array_join(F.transform(
        path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def manifest(rows: DataFrame, digest: Column, group: Column, order: Sequence[Column],
             carried: Sequence[Column | str] = (), fanout: int = 2) -> DataFrame:
    """The columns ``carried``, then ``leaf``, ``subroot``, ``root`` and ``path`` for every row.

    ``digest`` is the row's own digest; within ``group`` the rows stand by ``order``, ascending
    with nulls first, and groups stand likewise. A group of one row has its digest as subroot.
    Rows that are equal in ``order`` stand by their digests, so the root does not depend on how
    the table is stored. An empty table gives no row. Other columns of ``rows`` are ignored.
    """
    keys = [f"k{i}" for i in range(len(order))]
    nodes = rows.select(F.struct(*carried, F.lit(0).alias("_")).alias("row"),
                        digest.alias("digest"), group.alias("group"),
                        *[column.alias(key) for column, key in zip(order, keys)])
    nodes = _numbered(nodes, ["group", *keys, "digest"]).drop(*keys)
    # a tree is known by the place of its first row
    trees = nodes.groupBy("group").agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    trees = stored(trees, "manifest-trees").withColumnRenamed("group", "of")
    nodes = nodes.join(trees, F.col("group").eqNullSafe(F.col("of"))).select(
        "row", "digest", "tree", (F.col("place") - F.col("tree")).alias("place"), "size")
    levels = _levels(nodes, fanout)

    tops = levels[0].where("size = 1").select("tree", "digest")
    for level in levels[1:]:
        tops = tops.union(level.where("size = 1").select("tree", "digest"))
    tops = _numbered(tops, ["tree"])
    above = _levels(tops.select(F.col("tree").alias("row"), "digest", F.lit(0).alias("tree"),
                                "place", F.lit(tops.count()).alias("size")), fanout)
    above = _paths(above, fanout).select(F.col("row").alias("tree"), "root",
                                         F.col("path").alias("upper"))
    lower = _paths(levels, fanout).withColumnRenamed("root", "subroot")
    names = rows.select(*carried).columns if carried else []
    return lower.join(above, "tree").select(
        *[F.col("row")[name].alias(name) for name in names], F.col("digest").alias("leaf"),
        "subroot", "root", F.concat("path", "upper").alias("path"))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, each row's position in the order, counted from 0.

    Rows are sorted in ranges and written once with their number within the range; the sizes of
    the ranges before it, one small row for each range, make that the position in the table.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = stored(ranges.withColumn("id", F.monotonically_increasing_id()), "manifest-order")
    within = F.col("id").bitwiseAND(F.lit((1 << 33) - 1))  # the higher bits count the ranges
    ranges = ranges.withColumn("range", F.shiftright("id", 33)).withColumn("within", within)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(F.count("*").alias("n")).select(
        "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    return ranges.join(starts, "range").withColumn("place", F.col("start") + F.col("within")) \
        .drop("range", "id", "within", "start")


def _levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels of the trees, from the rows up: each node with its siblings' digests joined
    into ``before`` and ``after``. ``size`` counts the nodes of its tree on that level."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels = []
    while True:
        slot = F.col("place") % fanout
        level, siblings = nodes, []
        for shift in range(1, fanout):
            other = (slot + shift) % fanout
            sibling = nodes.select(F.col("tree").alias("to_tree"), F.col("place").alias("to"),
                                   F.struct(slot.alias("slot"), "digest").alias(f"s{shift}"))
            level = level.join(sibling, (F.col("tree") == F.col("to_tree")) & (
                F.col("place") - slot + other == F.col("to")), "left").drop("to_tree", "to")
            siblings.append(f"s{shift}")
        found = F.array_sort(F.array_compact(F.array(*siblings)))
        joined = lambda wanted: F.array_join(F.transform(
            F.filter(found, wanted), lambda s: s["digest"]), "")
        level = level.withColumns({"before": joined(lambda s: s["slot"] < slot),
                                   "after": joined(lambda s: s["slot"] > slot)}).drop(*siblings)
        levels.append(stored(level, "manifest-level"))
        if largest <= 1:
            return levels
        largest = -(-largest // fanout)
        nodes = levels[-1].where((F.col("size") > 1) & (slot == 0)).select(
            "tree", F.expr(f"place div {fanout}").alias("place"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"),
            F.expr(f"(size + {fanout - 1}) div {fanout}").alias("size"))


def _paths(levels: list[DataFrame], fanout: int) -> DataFrame:
    """The rows of the lowest level with their tree's ``root`` and their ``path`` to it."""
    below = None
    for level in reversed(levels):
        step = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))) \
            .otherwise(F.array()).cast(PATH_TYPE)
        if below is None:
            below = level.withColumns({"root": F.col("digest"), "path": step})
            continue
        above = below.select(F.col("tree").alias("to_tree"), F.col("place").alias("to"),
                             F.col("root").alias("above"), F.col("path").alias("rest"))
        below = level.join(above, (F.col("tree") == F.col("to_tree")) & (
            F.expr(f"place div {fanout}") == F.col("to")) & (F.col("size") > 1), "left")
        below = below.withColumns({
            "root": F.coalesce("above", "digest"),
            "path": F.concat(step, F.coalesce("rest", F.array().cast(PATH_TYPE)))})
        below = below.drop("to_tree", "to", "above", "rest")
    return below.drop("before", "after", "place", "size")
