"""Find benchmark passages in a corpus through a positional inverted index.

The index holds postings (document, position) of the corpus words that
matter: for each passage its rarest word in this corpus.  A posting, moved
back by the word's offset in the passage, is the only place where the passage
can start, and the words that follow there decide.  Postings stay with
their documents, so the corpus is read where it lies: no text is shuffled to
find matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.functions.joins import bounded_broadcast
from tickfold.llm.frames import BETWEEN_WORDS, CAPITALS, SMALL, WORD, free_names, quoted, stored, without

ADDED = ["n_words", "n_hit", "item_ids", "contaminated"]


def passages(items: DataFrame, length: int, item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Every run of ``length`` words of each item (all words of a shorter one):
    item, passage (array of words).  Items without words have none."""
    words = F.regexp_extract_all(F.translate(quoted(text_column), CAPITALS, SMALL), F.lit(WORD), F.lit(0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (items.select(quoted(item_column).cast("string").alias("item"), words.alias("words")).where(F.size("words") > 0)
            .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("passage")).distinct())


def corpus_words(text: Column) -> Column:
    """Words in order; the first and last may be empty, which no term matches."""
    return F.split(text, BETWEEN_WORDS)


def n_corpus_words(text: Column) -> Column:
    words = corpus_words(text)
    ends = F.when(text == "", 1).otherwise(words[0].eqNullSafe("").cast("int") + F.element_at(words, -1).eqNullSafe("").cast("int"))
    return F.when(text.isNull(), 0).otherwise(F.greatest(F.size(words) - ends, F.lit(0))).cast("long")


def with_rarest_words(found: DataFrame, docs: DataFrame, text_column: str, rarest: int) -> DataFrame:
    """``found`` (passage, ...) with ``anchors``: its ``rarest`` rarest corpus
    words as (frequency, offset, term), rarest first.

    Frequencies count every occurrence in the corpus.  Passages with a word
    that the corpus lacks can't occur and are left out.  Terms are lower-cased
    beyond ASCII too, which only ever adds places to look at.
    """
    terms = found.select(F.explode("passage").alias("word")).select(F.lower("word").alias("term")).distinct()
    counts = stored(docs.select(F.explode(corpus_words(quoted(text_column))).alias("word"))
                    .join(bounded_broadcast(terms), F.lower("word") == F.col("term"))
                    .groupBy("term").agg(F.count("*").alias("frequency")))
    keyed = found.withColumn("id", F.xxhash64("passage"))
    ranked = (keyed.select("id", F.size("passage").alias("n"), F.posexplode("passage").alias("offset", "word"))
              .withColumn("term", F.lower("word")).join(counts, "term")
              .groupBy("id", "n").agg(F.sort_array(F.collect_set(F.struct("frequency", "offset", "term"))).alias("anchors"))
              .where(F.size("anchors") == F.col("n")).select("id", F.slice("anchors", 1, rarest).alias("anchors")))
    return keyed.join(ranked, "id").drop("id")


def exact_matches(docs: DataFrame, items: DataFrame, length: int, *, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Each place in ``docs`` where a passage of ``items`` occurs word for word:
    doc, text_hash, start (from 0), length, item."""
    found = passages(items, length, item_column, item_text_column)
    found = with_rarest_words(found, docs, text_column, 1)
    searched = stored(found.select(F.col("anchors")[0]["term"].alias("term"), F.col("anchors")[0]["offset"].alias("offset"),
                                   F.array_join("passage", " ").alias("passage"), F.size("passage").alias("length"), "item"))
    text = quoted(text_column)
    postings = docs.select(quoted(id_column).alias("doc"), F.xxhash64(text).alias("text_hash"), corpus_words(text).alias("words")).select(
        "doc", "text_hash", "words", F.posexplode("words").alias("position", "word"))
    start = F.col("position") - F.col("offset")
    there = F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")), " ")
    # Lower-casing all letters is fast and only lets more through; the exact
    # comparison, which leaves letters beyond ASCII as they are, decides.
    return (postings.join(bounded_broadcast(searched), (F.lower("word") == F.col("term")) & (start >= 0) & (F.lower(there) == F.lower("passage"))
                          & (F.translate(there, CAPITALS, SMALL) == F.col("passage")))
            .select("doc", "text_hash", start.alias("start"), "length", "item"))


def near_matches(docs: DataFrame, items: DataFrame, length: int, *, terms: int = 3, within: int = 30, id_column: str = "doc_id",
                 text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Places where the ``terms`` rarest words of a passage stand within
    ``within`` words of the rarest, in any order: doc, text_hash, position,
    item.  Finds reworded passages that ``exact_matches`` misses."""
    found = with_rarest_words(passages(items, length, item_column, item_text_column), docs, text_column, terms)
    searched = stored(found.select(F.transform("anchors", lambda a: a["term"]).alias("terms"), "item").distinct())
    text = quoted(text_column)
    postings = docs.select(quoted(id_column).alias("doc"), F.xxhash64(text).alias("text_hash"), corpus_words(text).alias("words")).select(
        "doc", "text_hash", "words", F.posexplode("words").alias("position", "word"))
    first = F.greatest(F.col("position") - within, F.lit(0))
    around = F.transform(F.slice("words", first + 1, F.col("position") - first + within + 1), F.lower)
    return (postings.join(bounded_broadcast(searched), (F.lower("word") == F.col("terms")[0]) & (F.size(F.array_except("terms", around)) == 0))
            .select("doc", "text_hash", "position", "item").distinct())


def find_contamination(docs: DataFrame, items: DataFrame, *, length: int = 13, least_share: float = 0.05, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any occurring passage
    of ``length`` words), ``item_ids`` (sorted ids of the items found, as text)
    and ``contaminated`` (hit words make up ``least_share`` of the document).

    Null and empty texts have no words and are clean.  Items without an id
    mark words but aren't listed.  Columns of ``docs`` with an added name are
    replaced.
    """
    hits = exact_matches(docs, items, length, id_column=id_column, text_column=text_column, item_column=item_column,
                         item_text_column=item_text_column)
    # Passages overlap: each adds only the words beyond the furthest end before it.
    end = F.col("start") + F.col("length")
    before = Window.partitionBy("doc", "text_hash").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.groupBy("doc", "text_hash", "start", "length").agg(F.collect_set("item").alias("items"))
    per_doc = (spans.withColumn("new", F.greatest(end - F.greatest(F.coalesce(F.max(end).over(before), F.lit(0)), "start"), F.lit(0)))
               .groupBy("doc", "text_hash").agg(F.sum("new").alias("hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))

    doc, text_hash, hit, found, words = free_names(docs, ["doc", "text_hash", "hit", "items", "words"])
    text = quoted(text_column)
    joined = (docs.withColumns({words: n_corpus_words(text), text_hash + "_": F.xxhash64(text)})
              .join(per_doc.toDF(doc, text_hash, hit, found), quoted(id_column).eqNullSafe(F.col(doc)) & (F.col(text_hash + "_") == F.col(text_hash)), "left"))
    n_hit = F.coalesce(F.col(hit), F.lit(0)).cast("long")
    return joined.select(
        *without(docs, ADDED), F.col(words).alias("n_words"), n_hit.alias("n_hit"),
        F.coalesce(F.col(found), F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit >= F.lit(least_share).cast("decimal(10,6)") * F.col(words))).alias("contaminated"))
