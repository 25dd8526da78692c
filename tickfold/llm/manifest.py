"""A Merkle manifest of a dataset: one digest that fixes every row, and a proof
for each row that it belongs to it.

The rows of a group (a language, say) are the leaves of a tree in which every
``FANOUT`` neighbours have one parent; the groups' roots are the leaves of
another one.  A row's proof lists its siblings on each level up to the root, so
whoever has the root can check a single row without the others.

Proofs are made a block of leaves at a time.  A block works out its lower levels
once for all of its rows and lacks only the siblings of the nodes above it: the
same few for every row.  It fetches those in one join and then writes each
row's proof by itself.  Only digests are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.functions.joins import bounded_broadcast
from tickfold.llm.frames import quoted, stored

FANOUT = 8
#: Levels that a block of leaves covers.
LEVELS = 3
BLOCK = FANOUT**LEVELS


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values in order, as lower-case hex.

    Each value comes after its length in bytes, so that no two rows look alike;
    a null is a hyphen.
    """
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its ``proof`` lead to: the manifest's if the row is intact."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of ``proof`` one after another, from the lowest level up and from left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")


def with_proofs(leaves: DataFrame, group: str, order: str, *, leaf: str = "leaf") -> DataFrame:
    """``leaves`` with the root of their ``group``, the root of all and their proof.

    ``leaf`` holds each row's digest.  Adds ``subroot``, ``root`` and ``proof``, an
    array with the siblings to the ``left`` and ``right`` on each level; columns of
    these names are replaced.  Rows of a group are ordered by ``order``, then by
    their digest; a null group is one too, and comes first.  Equal rows count one
    by one.  A group of one row has that row's digest as its root.  No rows, no root.
    """
    kept = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "proof")]
    rows = leaves.select(F.struct(quoted(group)).alias("tree"), F.struct(quoted(order), quoted(leaf)).alias("key"), quoted(leaf).alias("leaf"),
                         F.struct(*[quoted(c) for c in kept]).alias("row"))
    proved = _proved(rows)
    roots = proved.tops.select(F.struct(F.lit(0)).alias("tree"), F.col("tree").alias("key"), F.col("top").alias("leaf"), F.struct("tree").alias("row"))
    whole = _proved(roots).rows().select(F.col("row.tree").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("rest"))
    return proved.rows(whole).select("row.*", F.col("top").alias("subroot"), "root", "proof")


class _proved:
    """Trees over ``leaves`` (tree, key, leaf, row): ``tops`` has the top digest of each."""

    def __init__(self, leaves: DataFrame):
        place = F.col("place")
        rows = _numbered(leaves).withColumn("block", F.expr(f"place div {BLOCK}"))
        in_order = F.array_sort(F.collect_list(F.struct("place", "leaf", "row")), lambda a, b: (a["place"] - b["place"]).cast("int"))
        blocks = rows.groupBy("tree", "block").agg(F.first("size").alias("size"), in_order.alias("rows"))
        # Levels of the tree: digits of the last place in base FANOUT, none for a single leaf.
        height = F.when(F.col("size") > 1, F.length(F.conv((F.col("size") - 1).cast("string"), 10, FANOUT))).otherwise(0)
        levels = _let(F.transform("rows", lambda r: r["leaf"]), lambda a: _let(_parents(a), lambda b: _let(_parents(b), lambda c: F.array(a, b, c, _parents(c)))))
        self.blocks = stored(blocks.select("tree", "block", height.alias("height"), "rows", levels.alias("levels")))
        nodes = self.blocks.select("tree", F.col("block").alias("place"), "height", F.col("levels")[F.least("height", F.lit(LEVELS))][0].alias("digest"))
        self.runs, done = [], nodes.where(F.col("height") <= LEVELS)
        highest = nodes.agg(F.max("height")).first()[0] or 0
        for level in range(LEVELS, highest):
            run = (nodes.where(F.col("height") > level).groupBy("tree", F.expr(f"place div {FANOUT}").alias("run"))
                   .agg(F.first("height").alias("height"), F.transform(F.sort_array(F.collect_list(F.struct(place, "digest"))), lambda n: n["digest"]).alias("digests")))
            run = stored(run)
            self.runs.append(run.select("tree", "run", "digests", F.lit(level).alias("level")))
            nodes = run.select("tree", F.col("run").alias("place"), "height", F.sha2(F.array_join("digests", ""), 256).alias("digest"))
            done = done.unionAll(nodes.where(F.col("height") == level + 1))
        self.tops = done.select("tree", F.col("digest").alias("top"))

    def rows(self, whole: DataFrame | None = None) -> DataFrame:
        """Each leaf's row with the ``top`` of its tree and its ``proof``, which goes on
        with the ``rest`` of the tree's own proof in ``whole`` (tree, root, rest)."""
        above = self.tops if whole is None else self.tops.join(whole, "tree")
        blocks = self.blocks.join(bounded_broadcast(above), "tree")
        if self.runs:
            blocks = blocks.join(self._missing(), ["tree", "block"], "left")
        upper = F.coalesce("upper", F.array()) if self.runs else F.array()
        rest = F.concat(upper, F.col("rest")) if whole is not None else upper
        local = F.least("height", F.lit(LEVELS))

        def proof(i: Column) -> Column:
            lower = [_siblings(F.col("levels")[k], F.floor(i / FANOUT**k).cast("int")) for k in range(LEVELS)]
            return F.concat(F.slice(F.array(*lower), F.lit(1), local), F.col("rest_"))

        each = F.transform("rows", lambda r, i: F.struct(r["row"].alias("row"), proof(i).alias("proof")))
        kept = ["top"] if whole is None else ["top", "root"]
        return blocks.withColumn("rest_", rest).select(*kept, F.inline(each))

    def _missing(self) -> DataFrame:
        """The siblings of the nodes above each block, level by level: tree, block, upper."""
        runs = self.runs[0]
        for more in self.runs[1:]:
            runs = runs.unionAll(more)
        wanted = (self.blocks.where(F.col("height") > LEVELS)
                  .select("tree", "block", F.explode(F.sequence(F.lit(LEVELS), F.col("height") - 1)).alias("level"))
                  .withColumn("place", F.floor(F.col("block") / F.pow(F.lit(FANOUT), F.col("level") - LEVELS)).cast("long"))
                  .withColumn("run", F.expr(f"place div {FANOUT}")))
        found = wanted.join(runs, ["tree", "level", "run"]).select("tree", "block", "level", _siblings(F.col("digests"), F.col("place") % FANOUT).alias("siblings"))
        return found.groupBy("tree", "block").agg(F.transform(F.sort_array(F.collect_list(F.struct("level", "siblings"))), lambda x: x["siblings"]).alias("upper"))


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``place`` in their tree, from 0, and its ``size``.

    Rows are sorted across partitions; only the count of each tree in each
    partition is then added up.
    """
    in_parts = stored(leaves.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key")
                      .withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}))
    counts = in_parts.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return in_parts.join(bounded_broadcast(counts), ["tree", "part"]).select("tree", "leaf", "row", (F.col("at") + F.col("shift")).alias("place"), "size")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _parents(nodes: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int")),
                       lambda i: F.sha2(F.array_join(F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT)), ""), 256))


def _siblings(nodes: Column, place: Column) -> Column:
    """The other nodes of the run that node ``place`` is in."""
    at = (place % FANOUT).cast("int")
    side = lambda first, n: F.array_join(F.slice(nodes, first.cast("int"), n), "")
    return F.struct(side(place - at + 1, at).alias("left"), side(place + 2, FANOUT - 1 - at).alias("right"))
