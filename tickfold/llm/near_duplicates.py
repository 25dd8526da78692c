"""Near-duplicate documents by weighted minwise hashing.

Documents are bags of five-word shingles weighted by TF-IDF.  Improved
consistent weighted sampling draws ``SAMPLES`` samples of each bag; two bags
share a sample with the probability of their weighted Jaccard similarity.
Every shingle has the weight that its own exact number of documents gives it.
Documents that agree on a whole band of samples are candidates, and their exact
weighted similarity decides.  Documents with the same words in the same order are one.

A few pivots of each band settle most documents, so a huge group of copies costs
a few comparisons per member.  Documents of bands that still hold several classes
are grouped anew, by their rarest shingles: similar ones must share one, before too
much of either was passed over.  These groups are compared through more and more
pivots, until each holds one class or every pair across classes that can still be
similar was compared.  So a large group of documents that are only somewhat alike
costs few comparisons, and no link between candidates is lost.
Texts are read where they lie; only those of candidates are exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.functions.joins import bounded_broadcast
from tickfold.llm.components import join_classes
from tickfold.llm.frames import dropping_shuffles, dropping_tables, free_names, packed, quoted, without, written
from tickfold.llm.shingles import HASH_BITS, shingle_bags, shingles

SIMILARITY = 0.8
BANDS, ROWS = 12, 3
SAMPLES = BANDS * ROWS
#: Documents whose samples agree less than this can't be similar: at a
#: similarity of 0.8 that is almost four standard deviations off.
LEAST_AGREEMENT = 0.55
#: Bounds from summed weights leave room for rounding.
LEAST_BOUND = SIMILARITY - 1e-6
#: What similar documents share, as a part of both their weights together.
LEAST_SHARED = LEAST_BOUND / (1 + LEAST_BOUND)
#: Pivots per band in the first pass; each later pass takes ``MORE_PIVOTS`` times as many.
PIVOTS, MORE_PIVOTS = 3, 8

_TABLE_BITS = 13
_TABLE = 1 << _TABLE_BITS


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gamma(2, 1) values for ``r``, their logs for ``c`` and uniform ``b``.

    A hash of (shingle, sample) picks from them, so every executor draws the
    same random numbers for the same shingle.
    """
    random = np.random.Generator(np.random.PCG64(20_240_607))
    return (random.gamma(2, 1, _TABLE).astype(np.float32), np.log(random.gamma(2, 1, _TABLE)).astype(np.float32),
            random.random(_TABLE).astype(np.float32))


_R, _LOG_C, _B = _tables()
_SAMPLE_STEPS = np.random.Generator(np.random.PCG64(7)).integers(1 << 63, size=SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def weighted_samples(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``SAMPLES`` consistent weighted samples of each bag, as 32-bit codes.

    Bag ``i`` holds the distinct ``hashes[starts[i]:starts[i + 1]]``; none is empty.
    """
    log_w = np.log(weights).astype(np.float32)
    codes = np.empty((len(starts) - 1, SAMPLES), dtype=np.int32)
    pick = lambda table, h, above: np.take(table, ((h << np.uint64(above)) >> np.uint64(64 - _TABLE_BITS)).view(np.int64), mode="clip")
    for k in range(SAMPLES):
        h = hashes * _SAMPLE_STEPS[k]
        r, b = pick(_R, h, 0), pick(_B, h, _TABLE_BITS)
        # Both bags' smallest value is the same number only if it is from the
        # same shingle and weight step, so its bits name the sample.
        least = pick(_LOG_C, h, 2 * _TABLE_BITS) - r * (np.floor(log_w / r + b) - b + 1)
        codes[:, k] = np.minimum.reduceat(least, starts[:-1]).view(np.int32)
    return codes


def idf(in_documents: np.ndarray, n_documents: int) -> np.ndarray:
    """How rare shingles are: 1 if in all documents, 1 more for every tenth part of them."""
    return (1 + np.log10(n_documents / in_documents)).astype(np.float32)


def planes(numbers: np.ndarray) -> bytes:
    """64-bit ``numbers`` as all their lowest bytes, then all the next ones: small numbers
    leave long runs of zeros, which compress to almost nothing."""
    return np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def from_planes(found: bytes) -> np.ndarray:
    """The numbers that ``planes`` stored."""
    return np.ascontiguousarray(np.frombuffer(found, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def signed_texts(texts: DataFrame) -> DataFrame:
    """Digest, summed weight, samples and each shingle's rarity of the different
    ``texts`` (text_hash, text, copies) that have words.

    Texts are dealt into parts.  The counts of each part's shingles are added up over
    all parts, a range of hashes at a time, and every part gets back those of its own
    shingles.  So no task holds the counts of the whole corpus.
    """
    n_documents, size = (x or 0 for x in texts.agg(F.sum("copies"), F.sum(F.octet_length("text"))).first())
    n_parts = 1 + min(size >> 20, max(256, size >> 24))
    n_ranges = 1 + (size >> 23)
    parts = texts.select(F.pmod("text_hash", F.lit(n_parts)).alias("part"), "text_hash", "text", "copies")

    def count(part: pd.DataFrame) -> pd.DataFrame:
        bags = list(shingle_bags(part["text"]))
        in_text = np.concatenate([np.diff(starts) for _, starts, *_ in bags])
        found, at = np.unique(np.concatenate([hashes for hashes, *_ in bags]), return_inverse=True)
        n = np.bincount(at, weights=np.repeat(part["copies"].to_numpy(), in_text), minlength=len(found)).astype(np.int64)
        ends = np.searchsorted(found * np.uint64(n_ranges) >> np.uint64(HASH_BITS), np.arange(n_ranges + 1, dtype=np.uint64))
        used = [(r, a, b) for r, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if b > a]
        return pd.DataFrame({"part": part["part"].iloc[0], "range": [r for r, *_ in used], "shingles": [planes(np.diff(found[a:b].view(np.int64), prepend=0)) for _, a, b in used],
                             "n": [planes(n[a:b]) for _, a, b in used]})

    def add_up(counts: pd.DataFrame) -> pd.DataFrame:
        _, at = np.unique(np.concatenate([np.cumsum(from_planes(x)) for x in counts["shingles"]]), return_inverse=True)
        total = np.bincount(at, weights=np.concatenate([from_planes(x) for x in counts["n"]])).astype(np.int64)[at]
        ends = np.cumsum(counts["n"].map(len)) // total.itemsize
        return counts[["part", "range"]].assign(n=[planes(x) for x in np.split(total, ends[:-1])])

    def sign(part: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        in_documents = np.concatenate([from_planes(x) for x in totals.sort_values("range")["n"]] or [np.empty(0, np.int64)])
        bags = list(shingle_bags(part["text"]))
        _, at = np.unique(np.concatenate([hashes for hashes, *_ in bags]), return_inverse=True)
        rarity, first, found = idf(in_documents, n_documents)[at], 0, []
        for hashes, starts, counts, digests in bags:
            full, own = np.flatnonzero(np.diff(starts)), rarity[:len(hashes)]
            if len(full):
                weights = counts * own.astype(np.float64)
                found.append(pd.DataFrame({
                    "text_hash": part["text_hash"].to_numpy()[first + full], "digest": [digests[i] for i in full], "weight": np.add.reduceat(weights, starts[full]),
                    "samples": list(weighted_samples(hashes, weights, np.append(starts[full], starts[-1]))), "rarity": [own[starts[i]:starts[i + 1]].tobytes() for i in full]}))
            rarity, first = rarity[len(hashes):], first + len(digests)
        return pd.concat(found) if found else pd.DataFrame(columns=["text_hash", "digest", "weight", "samples", "rarity"])

    # Stored, so that the counts of the parts are gone before the texts are signed.
    totals = written(parts.groupBy("part").applyInPandas(count, "part long, range int, shingles binary, n binary")
                     .groupBy("range").applyInPandas(add_up, "part long, range int, n binary"))
    return parts.groupBy("part").cogroup(totals.groupBy("part")).applyInPandas(sign, "text_hash long, digest binary, weight double, samples array<int>, rarity binary")


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", class_column: str = "class_id") -> DataFrame:
    """``docs`` with the class of each: the smallest id among the documents it is
    linked to, directly or through others.

    Texts are linked if their weighted Jaccard similarity is 0.8 or more.  A
    text of one to four words is a single shingle.  Null texts and texts without
    words are no copies of each other: their class is their own id.  Rows without
    an id take part and get their group's class, null if no row of it has an id.
    A column named like ``class_column`` is replaced.
    """
    text, row_id = quoted(text_column), quoted(id_column)
    lookup = _classes_of_texts(docs, id_column, text_column)
    smallest = lookup.groupBy("class").agg(F.min("id").alias("class_id"))
    its_hash, its_class, known = free_names(docs, ["text_hash", "its_class", "known"])
    lookup = lookup.select("text_hash", "class").join(smallest, "class").select("text_hash", "class_id", F.lit(True)).toDF(its_hash, its_class, known)
    return (docs.join(lookup, F.when(text.isNotNull(), F.xxhash64(text)) == F.col(its_hash), "left")
            .select(*without(docs, [class_column]), F.when(F.col(known), F.col(its_class)).otherwise(row_id).alias(class_column)))


def without_near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One of the ``docs`` of each class of near copies: that with the smallest id.

    All null texts and texts without words stay.
    """
    text = quoted(text_column)
    lookup = _classes_of_texts(docs, id_column, text_column)
    first = lookup.groupBy("class").agg(F.min_by("text_hash", F.struct(F.col("id").isNull(), "id", "text_hash")).alias("first"))
    its_hash, its_id, copies, kept = free_names(docs, ["text_hash", "its_id", "copies", "kept"])
    lookup = lookup.join(first, "class").select("text_hash", "id", "copies", F.col("text_hash") == F.col("first")).toDF(its_hash, its_id, copies, kept)
    found = (docs.join(lookup, F.when(text.isNotNull(), F.xxhash64(text)) == F.col(its_hash), "left")
             .where(F.col(kept).isNull() | (F.col(kept) & quoted(id_column).eqNullSafe(F.col(its_id)))))
    # Only a text that is there several times can have the same id again, so no other is exchanged for it.
    once = F.coalesce(F.col(copies), F.lit(1)) == 1
    return found.where(once).unionAll(found.where(~once).dropDuplicates([its_hash])).drop(its_hash, its_id, copies, kept)


def _classes_of_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The different texts of ``docs`` that have words: text_hash, class, copies and their smallest id."""
    text, spark = quoted(text_column), docs.sparkSession
    with dropping_shuffles(spark), dropping_tables(spark):
        rows = docs.select(quoted(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text")).where("text is not null")
        texts = written(rows.groupBy("text_hash").agg(F.min("id").alias("id"), F.any_value("text").alias("text"), F.count("*").alias("copies")))
        # One node per sequence of words; a text of each is looked up by its hash.
        signed = written(signed_texts(texts))
        texts_of = signed.select("text_hash", F.xxhash64("digest").alias("node")).join(texts.select("text_hash", "id", "copies"), "text_hash")
        nodes = written(signed.groupBy("digest").agg(F.min("text_hash").alias("text_hash"), *[F.any_value(c).alias(c) for c in ("weight", "samples", "rarity")])
                       .select(F.xxhash64("digest").alias("node"), "text_hash", "weight", "samples", "rarity"))
        lookup = texts_of.join(similar_nodes(nodes, texts), "node", "left").withColumn("class", F.coalesce("class", "node"))
        return written(lookup.select("text_hash", "class", "id", "copies"), keep=True)


def similar_nodes(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Classes of the stored ``nodes`` (node, text_hash, weight, samples, rarity) that have a
    link: node, class.  ``rows`` (text_hash, text) holds the texts."""
    bands = F.array(*[F.xxhash64(F.lit(b), F.slice("samples", b * ROWS + 1, ROWS)) for b in range(BANDS)])
    shared = nodes.select("node", F.posexplode(bands).alias("n", "band"))
    sizes = shared.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    # A document's place in a band is a number from its hash between 0 and the band's
    # size, so the first few of any band are found without sorting it.
    place = F.pmod(F.xxhash64("band", "node"), F.lit(1 << 52)) / (1 << 52)
    place = lambda: F.pmod(F.xxhash64("band", "node"), F.lit(1 << 52)) / (1 << 52) * F.col("size")
    members = written(shared.join(sizes, "band").select("band", "n", "node", place().alias("place"), "size"))
    candidates = nodes.join(members.select("node").distinct(), "node")
    texts = written(rows.select("text_hash", "text").join(candidates.select("node", "text_hash", "rarity"), "text_hash").select("node", "text", "rarity"))
    # One byte of a hash of each sample is enough to tell how many agree.
    signatures = written(candidates.select("node", "weight", bands.alias("bands"), F.transform("samples", lambda x: (F.pmod(F.hash(x), F.lit(256)) - 128).cast("tinyint")).alias("samples")))

    # The likest of a few pivots settles most documents, so that few bands stay open.
    classes = packed(nodes.select("node", F.col("node").alias("class")).limit(0))
    whole = members.join(nodes.select("node", F.col("weight").alias("kept")), "node").withColumn("class", F.col("node"))
    classes = join_classes(classes, similar_pairs(likest_pivots(pairs_with_pivots(whole, signatures, 0, PIVOTS)), texts))
    open_nodes = packed(in_split_bands(members, classes).select("node").distinct())
    rare = written(rarest_shingles(texts.join(open_nodes, "node")))
    # Even the lightest member of a group may be too heavy for what is left of another one.
    groups = rare.groupBy("band").agg(F.count("*").alias("size"), F.min("weight").alias("lightest")).where("size > 1")
    members = (rare.join(groups, "band").where(F.col("kept") >= LEAST_SHARED * (F.col("weight") + F.col("lightest")))
               .select("band", F.lit(0).alias("n"), "node", "kept", place().alias("place"), "size"))
    done, upto = 0, PIVOTS * MORE_PIVOTS
    while True:
        current = written(in_split_bands(members.where(F.col("size") > done), classes))
        if current.isEmpty():
            return classes
        pairs = packed(pairs_with_pivots(current, signatures, done, upto))
        likest = likest_pivots(pairs)
        classes = join_classes(classes, similar_pairs(likest, texts))
        of = lambda side: classes.select(F.col("node").alias(side), F.col("class").alias(f"{side}_class"))
        open_ = (pairs.join(likest, ["node", "pivot"], "left_anti").join(of("node"), "node", "left").join(of("pivot"), "pivot", "left")
                 .where(F.coalesce("node_class", "node") != F.coalesce("pivot_class", "pivot")).select("node", "pivot"))
        classes = join_classes(classes, similar_pairs(open_, texts))
        members = current.drop("class")
        done, upto = upto, upto * MORE_PIVOTS


def pairs_with_pivots(members: DataFrame, signatures: DataFrame, done: int, upto: int) -> DataFrame:
    """Pairs (node, pivot, agree) of different classes that may be similar: pivots
    at the places from ``done`` to ``upto`` of a band with its other ``members``.

    Two members share no more than the smaller of what both have ``kept``.
    """
    current = members.join(signatures, "node")
    pivots = current.where((F.col("place") >= done) & (F.col("place") < upto)).select(
        "band", *[F.col(c).alias("pivot" if c == "node" else f"pivot_{c}") for c in ("node", "class", "samples", "bands", "weight", "kept", "place")])
    same = F.zip_with("samples", "pivot_samples", lambda a, b: (a == b).cast("int"))
    agree = F.aggregate(same, F.lit(0), lambda n, x: n + x)
    # A pair that shares several bands is taken in the first of them.
    earlier = F.arrays_overlap(F.slice("bands", F.lit(1), F.col("n")), F.slice("pivot_bands", F.lit(1), F.col("n")))
    new = (F.col("pivot_class") != F.col("class")) & ((F.col("place") > F.col("pivot_place")) | (F.col("place") < done))
    enough = F.least("kept", "pivot_kept") >= LEAST_SHARED * (F.col("weight") + F.col("pivot_weight"))
    return (pivots.join(current, (pivots["band"] == current["band"]) & new & enough & (agree >= LEAST_AGREEMENT * SAMPLES) & ~earlier)
            .select("node", "pivot", agree.alias("agree")).distinct())


def likest_pivots(pairs: DataFrame) -> DataFrame:
    """The pivot that each node of ``pairs`` agrees with most."""
    return pairs.groupBy("node").agg(F.max_by("pivot", F.struct("agree", "pivot")).alias("pivot"))


def in_split_bands(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The ``members`` of bands that hold more than one class, with their class."""
    known = members.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    split = known.groupBy("band").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a <> b").select("band")
    return known.join(split, "band")


def rarest_shingles(texts: DataFrame) -> DataFrame:
    """The rarest shingles (band) of each of the ``texts`` (node, text, rarity), with the text's
    weight and what is ``kept`` of it from that shingle on.

    All texts take their shingles in the same order, the rarest first.  What comes before the
    first one that two texts share is in one of them only, so similar texts share one
    while most of both is left.
    """
    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first = 0
            for hashes, starts, counts, digests in shingle_bags(batch["text"]):
                own = batch.iloc[first:first + len(digests)]
                first += len(digests)
                rarity = np.frombuffer(b"".join(own["rarity"]), dtype=np.float32).astype(np.float64)
                owner = np.repeat(np.arange(len(own)), np.diff(starts))
                order = np.lexsort((hashes, -rarity, owner))
                parts = (counts * rarity)[order]
                passed = np.cumsum(parts) - parts
                weight = np.add.reduceat(parts, starts[:-1])[owner]
                kept = weight - (passed - passed[starts[:-1]][owner])
                found = kept >= LEAST_BOUND * weight
                yield pd.DataFrame({"node": own["node"].to_numpy()[owner[found]], "band": hashes[order][found].view(np.int64), "weight": weight[found], "kept": kept[found]})

    return texts.select("node", "text", "rarity").mapInPandas(rarest, "node long, band long, weight double, kept double")


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (node, pivot) whose exact weighted Jaccard similarity is high
    enough, as links (a, b)."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [weighted_jaccard(*pair) >= SIMILARITY for pair in zip(batch["text_a"], batch["rarity_a"], batch["text_b"], batch["rarity_b"])]
            yield batch.loc[keep, ["a", "b"]]

    pairs = packed(pairs.select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct())
    # Later passes need few texts; the others stay where they are.
    needed = bounded_broadcast(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    texts = texts.join(needed, "node", "left_semi")
    side = lambda x: texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}"), F.col("rarity").alias(f"rarity_{x}"))
    return packed(pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(check, "a long, b long"))


def weighted_jaccard(a: str, rarity_a: bytes, b: str, rarity_b: bytes) -> float:
    """Sum of the smaller over the sum of the larger shingle weights; 0 if neither has any."""
    (ha, na), (hb, nb) = shingles(a), shingles(b)
    wa, wb = (n * np.frombuffer(r, dtype=np.float32).astype(np.float64) for n, r in ((na, rarity_a), (nb, rarity_b)))
    _, ia, ib = np.intersect1d(ha, hb, assume_unique=True, return_indices=True)
    smaller, total = float(np.minimum(wa[ia], wb[ib]).sum()), float(wa.sum() + wb.sum())
    return smaller / (total - smaller) if total else 0.0
