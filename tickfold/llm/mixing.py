"""Mix the sources of a corpus to target weights, measured in words.

Each source has a share of the mix by weight.  Whole passes over a source
come first; the rest of its budget takes documents in the order of a hash key
and cuts the last one at the exact word.  The cut is found from prefix sums:
word counts per (source, key range), summed over the ranges, then over the
keys inside the one range that holds the cut.  Documents are never shuffled;
each compares its key with its source's cut.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.functions.joins import bounded_broadcast
from tickfold.llm.frames import free_names, quoted, stored, without

WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE_BEFORE = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
#: Key ranges per source: 2 to this power.
RANGE_BITS = 12
ADDED = ["size", "source_size", "target", "taken", "passes", "cut_words"]


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float], share: float, most: float) -> DataFrame:
    """Word targets of the sources in ``sizes`` (source, source_size).

    ``share`` of all words is dealt out by weight.  No source gets more than
    ``most`` times its size; what it can't take goes to the others by weight.
    Sources in the order of that limit per weight form a prefix that reaches
    it, so one running sum finds the common level of the rest.
    """
    if isinstance(weights, Mapping):
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    else:
        order = Window.orderBy(F.col("source").asc_nulls_last())
        weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    limited = (sizes.withColumn("weight", weight)
               .withColumn("budget", F.lit(share) * F.sum("source_size").over(everything))
               .where("weight > 0").withColumn("most", F.lit(most) * F.col("source_size")))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    level = ((F.col("budget") - F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, 0)) + F.col("most"))
             / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    return (limited.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(F.col("most"), F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | Sequence[float], *, share: float = 1.0, most: float = 2.0,
                seed: int = 17, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``docs`` with what the mix takes of each.

    Added are ``size`` (its words; a null text has none), ``source_size``,
    ``target`` (its source's words in the mix), ``taken`` (its words in the mix,
    repeats counted), ``passes`` (whole copies in the mix) and ``cut_words``
    (words of one more, partial copy).  ``weights`` names the sources, or
    is a cycle given to them in the order of their names, nulls last.
    Sources without weight are not taken.  Rows equal in id and text share a
    cut that falls on them.  Reruns agree.  Columns of ``docs`` with an added
    name are replaced; an empty table gives an empty result.
    """
    text, source = quoted(text_column), quoted(source_column)
    key = F.xxhash64(F.lit(seed), quoted(id_column), text)
    rows = docs.select(source.alias("source"), key.alias("key"), text.alias("text"))
    cell = F.shiftright("key", 64 - RANGE_BITS)
    ranges = stored(rows.groupBy("source", cell.alias("cell")).agg(F.sum(n_words(F.col("text"))).alias("words")))
    targets = stored(source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
                     .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
                     .withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")))
    targets = bounded_broadcast(targets)

    # The range that holds each source's cut, then the key inside it.
    upto = Window.partitionBy("source").orderBy("cell")
    cut_range = bounded_broadcast(
        ranges.withColumn("before", F.sum("words").over(upto) - F.col("words"))
        .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .where("before < rest and rest <= before + words").select("s", F.col("cell").alias("c"), "before", "rest"))
    inside = (rows.join(cut_range, F.col("source").eqNullSafe(F.col("s")) & (cell == F.col("c")))
              .groupBy("s", "key", "before", "rest").agg(F.sum(n_words(F.col("text"))).alias("words"), F.count("*").alias("n")))
    upto = Window.partitionBy("s").orderBy("key")
    cuts = (inside.withColumn("before", F.col("before") + F.sum("words").over(upto) - F.col("words"))
            .where("before < rest and rest <= before + words")
            .select("s", F.col("key").alias("cut_key"), F.floor((F.col("rest") - F.col("before")) / F.col("n")).alias("cut_words")))
    plan = stored(targets.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left")
                  .select(F.struct("source_size", "target", "passes", "cut_key", "cut_words").alias("plan"), "source"))

    k, size, its_plan, its_source, cut = free_names(docs, ["key", "size", "plan", "source", "cut"])
    plan = bounded_broadcast(plan.toDF(its_plan, its_source))
    p = F.col(its_plan)
    mixed = (docs.withColumns({k: key, size: n_words(text)})
             .join(plan, source.eqNullSafe(F.col(its_source)), "left")
             .withColumn(cut, F.when(F.col(k) < p["cut_key"], F.col(size)).when(F.col(k) == p["cut_key"], F.least(size, p["cut_words"])).otherwise(0)))
    passes = F.coalesce(p["passes"], F.lit(0))
    return mixed.select(
        *without(docs, ADDED), F.col(size).alias("size"), F.coalesce(p["source_size"], F.lit(0)).alias("source_size"),
        F.coalesce(p["target"], F.lit(0.0)).alias("target"), (passes * F.col(size) + F.col(cut)).alias("taken"),
        passes.alias("passes"), F.col(cut).alias("cut_words"))


def mixed_documents(mixed: DataFrame, text_column: str = "text") -> DataFrame:
    """The mix itself from ``mix_sources``: one row per copy taken, without the
    added columns.

    A document appears once for each whole pass and once more, with its text
    cut after ``cut_words`` words, if it is taken in part.  One without
    words appears once for each whole pass.
    """
    (copy,) = free_names(mixed, ["copy"])
    text = quoted(text_column)
    start = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD_AND_SPACE_BEFORE), F.lit(0)), 1, F.col("cut_words").cast("int")), "")
    last = (F.col(copy) == F.col("passes")) & (F.col("cut_words") < F.col("size"))
    copies = F.col("passes") + F.when(F.col("cut_words") > 0, 1).otherwise(0)
    return (mixed.withColumn(copy, F.explode(F.filter(F.sequence(F.lit(0), copies), lambda i: i < copies)))
            .withColumn(text_column, F.when(last, start).otherwise(text))
            .select(*[quoted(c) for c in mixed.columns if c not in ADDED]))
