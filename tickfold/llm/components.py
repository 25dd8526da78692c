"""Connected components over links that stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.llm.frames import packed


def join_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Merge ``classes`` (node, class) along new ``links`` (a, b).

    Returns node, class (the smallest node of its component) for every node
    of either table; nodes missing from ``classes`` start alone.  Small and large
    star steps alternate until every node hangs on a smallest one directly, which takes a number of passes
    that grows with the logarithm of the longest chain.  A node with very many
    links only ever passes on its smallest neighbour, taken by a partial aggregate.
    """
    of = lambda side: classes.select(F.col("node").alias(side), F.col("class").alias(f"class_{side}"))
    lifted = (links.join(of("a"), "a", "left").join(of("b"), "b", "left")
              .select(F.coalesce("class_a", "a").alias("a"), F.coalesce("class_b", "b").alias("b")).where("a <> b")
              .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    edges = packed(lifted)
    if edges.isEmpty():
        return classes
    while True:
        both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        ends = both.groupBy("u").agg(F.count_if(F.col("v") < F.col("u")).alias("smaller"), F.count_if(F.col("v") > F.col("u")).alias("larger"))
        if ends.where("smaller > 1 or (smaller = 1 and larger > 0)").isEmpty():
            break
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        # Larger neighbours hang on to the smallest (large star) ...
        large = packed(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct())
        # ... then each node's smaller neighbours do the same (small star).
        down = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(down, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        edges = packed(small)
    roots = edges.groupBy("u").agg(F.min("v").alias("root"))
    linked = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    nodes = classes.unionAll(linked.select("node", F.col("node").alias("class")).join(classes, "node", "left_anti"))
    return packed(nodes.join(roots, F.col("class") == F.col("u"), "left").select("node", F.coalesce("root", "class").alias("class")))
