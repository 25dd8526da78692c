"""Corpus jobs on small made-up documents, against plain Python."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickfold.llm import near_duplicates as near_duplicates_module
from tickfold.llm.decontamination import find_contamination, near_matches
from tickfold.llm.licences import licence_notices
from tickfold.llm.mixing import mix_sources, mixed_documents
from tickfold.llm.near_duplicates import SAMPLES, from_planes, near_duplicates, planes, signed_texts, similar_nodes, without_near_duplicates
from tickfold.llm.sharding import shard_by_bytes

SCHEMA = "doc_id long, text string, source string, size string, `odd.name` string"


def words(n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefgéß") for _ in range(pick.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: plain ones, a large group of copies, near copies, very
    long ones, repeated rows, nulls and texts without words."""
    found = [(i, " ".join(words(20 + i % 60, i)), f"s{i % 5}") for i in range(300)]
    found += [(1000 + i, " ".join(words(50, 7)), "s0") for i in range(200)]
    for i in range(40):
        text = words(100, 8)
        text[i] = "changed"
        found.append((2000 + i, " ".join(text), "s1"))
    found += [(3000, " ".join(words(30_000, 9)), "s2"), (3001, "", "s2"), (3002, None, "s3"), (3003, " .,! ", None),
              (None, " ".join(words(30, 9999)), None), (5, found[5][1], "s0"), (5, found[5][1], "s0"), (3004, "Three Words only", "s4")]
    return [(i, t, s, "kept", "x") for i, t, s in found]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_even_and_numbered_without_gaps(docs, rows):
    found = shard_by_bytes(docs, 6).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter((r[0], r[1]) for r in rows)
    assert all(r["size"] == len((r["text"] or "").encode()) + 8 for r in found)
    shards = defaultdict(list)
    for r in found:
        shards[r["shard"]].append(r)
    total = sum(r["size"] for r in found)
    largest = max(r["size"] for r in found)
    for members in shards.values():
        assert sorted(r["slot"] for r in members) == list(range(len(members)))
        assert sum(r["size"] for r in members) <= total / 6 + largest
    assert set(shards) <= set(range(6))


def test_shards_of_equal_texts_split_only_at_boundaries(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 3000, "one text").otherwise(F.concat(F.lit("text "), F.col("id"))).alias("text"))
    sizes = [r["b"] for r in shard_by_bytes(docs, 8).groupBy("shard").agg(F.sum("size").alias("b")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.02 * min(sizes)


def test_mix_meets_its_targets(docs, rows):
    found = mix_sources(docs, (5, 2, 1), share=1.5).collect()
    size = {s: sum(len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows if r[2] == s) for s in {r[2] for r in rows}}
    names = sorted((s for s in size if s), key=str.encode) + [None]
    # Give out the budget step by step, as one would by hand.
    target, left, open_ = dict.fromkeys(names, 0.0), 1.5 * sum(size.values()), dict(zip(names, itertools.cycle((5, 2, 1))))
    while left > 1e-6 and open_:
        weight = sum(open_.values())
        step = min([left / weight] + [(2 * size[s] - target[s]) / w for s, w in open_.items()])
        for s, w in open_.items():
            target[s] += step * w
        left -= step * weight
        open_ = {s: w for s, w in open_.items() if target[s] < 2 * size[s] - 1e-6}
    taken = Counter()
    for r in found:
        assert r["source_size"] == size[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
    assert len(found) == len(rows)
    for s in names:
        assert abs(taken[s] - target[s]) <= 3


def test_mixed_documents_hold_the_words_taken(docs):
    mixed = mix_sources(docs.drop("size"), {"s0": 3, "s1": 1}, share=0.5)
    taken = mixed.groupBy("source").agg(F.sum("taken").alias("n"))
    got = mixed_documents(mixed).groupBy("source").agg(F.sum(F.size(F.regexp_extract_all("text", F.lit(r"\S+"), F.lit(0)))).alias("n"))
    assert {r["source"]: r["n"] for r in taken.collect() if r["n"]} == {r["source"]: r["n"] for r in got.collect() if r["n"]}
    assert set(mixed_documents(mixed).columns) == {"doc_id", "text", "source", "odd.name"}


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_matches_a_plain_search(spark, docs, rows):
    long, hot = words(30_000, 9), words(50, 7)
    items = [(1, " ".join(long[100:120])), (2, " ".join(hot[:13]).upper().replace("É", "é").replace("SS", "ß")), (3, "THREE words"), (4, None), (5, "..."), (6, " ".join(words(20, 77))),
             (7, "x " + " ".join(hot[5:25])), (None, " ".join(hot[30:45])), (1, " ".join(long[100:120])), (8, "thrée words")]
    extra = [(4000, "Début, " + " ".join(hot[:13]) + " fin", "s0", "", ""), (4001, "THRÉE words", "s0", "", "")]
    table = docs.unionAll(spark.createDataFrame(extra, SCHEMA))
    found = find_contamination(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    windows = {(i, tuple(w[k:k + 13])) for i, t in items for w in [plain_words(t)] if w for k in range(max(1, len(w) - 12))}
    by_first = defaultdict(list)
    for i, w in windows:
        by_first[w[0]].append((i, w))
    assert len(found) == len(rows) + 2
    for r in found:
        doc, hit, ids = plain_words(r["text"]), set(), set()
        for k, word in enumerate(doc):
            for i, w in by_first[word]:
                if tuple(doc[k:k + len(w)]) == w:
                    hit.update(range(k, k + len(w)))
                    ids |= {str(i)} - {"None"}
        assert (r["n_words"], r["n_hit"], r["item_ids"]) == (len(doc), len(hit), sorted(ids)), r["doc_id"]
        assert r["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(doc))


def test_near_matches_find_reordered_passages(spark):
    passage = words(13, 1)
    docs = spark.createDataFrame([(1, " ".join(reversed(passage))), (2, " ".join(words(40, 2)))], "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(passage))], "item_id long, text string")
    assert {(r["doc"], r["item"]) for r in near_matches(docs, items, 13).collect()} == {(1, "9")}


def test_near_copies_share_a_class(docs, rows):
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        i = r["doc_id"]
        expected = 1000 if i and 1000 <= i < 2000 else 2000 if i and 2000 <= i < 3000 else i
        assert r["class_id"] == expected
    kept = Counter(r["doc_id"] for r in without_near_duplicates(docs).collect())
    assert kept == Counter({r[0] for r in rows if not (r[0] and (1000 < r[0] < 2000 or 2000 < r[0] < 3000))})


def test_near_duplicates_agree_with_all_pairs(spark):
    """Made-up chains of edits around the threshold."""
    rows = []
    for g in range(30):
        text = words(120, 100 + g)
        for i in range(6):
            rows.append((10 * g + i, " ".join(text)))
            text = list(text)
            for k in range(1 + g % 4):
                text[(37 * (i + 1) + 29 * k) % 120] = f"new{g}{i}{k}"
    bags = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, t in rows for w in [t.split()]}
    links = [(a, b) for a, b in itertools.combinations(bags, 2) if a // 10 == b // 10 and len(bags[a] & bags[b]) / len(bags[a] | bags[b]) >= 0.8]
    root = {i: i for i in bags}
    for _ in bags:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(found[i] == root[i] for i in bags) >= 0.98 * len(bags)
    assert all(found[i] >= root[i] for i in bags)


def test_stored_counts_come_back_and_compress():
    counts = np.array([1, 2, 1, 1 << 40, 3] + [1] * 10_000)
    assert (from_planes(planes(counts)) == counts).all() and len(from_planes(planes(counts[:0]))) == 0
    hashes = np.sort(np.random.default_rng(1).integers(1 << 44, size=100_000))
    size = lambda x: len(pa.compress(x, codec="lz4_raw", asbytes=True))
    assert size(planes(np.diff(hashes, prepend=0))) < 0.6 * size(hashes.tobytes())


def test_a_large_group_of_ever_less_like_copies_keeps_all_links(spark):
    # Made-up copies with 0 to 9 changed words: links end at some number of changes.
    rows = []
    for i in range(150):
        pick, text = random.Random(i), words(110, 12)
        for place in pick.sample(range(110), i % 10):
            text[place] = f"new{i}x{place}"
        rows.append((i, " ".join(text)))

    bags = [{tuple(w[j:j + 5]) for j in range(len(w) - 4)} for w in (t.split() for _, t in rows)]
    in_texts = Counter(x for bag in bags for x in bag)
    weight = {x: 1 - math.log10(n / len(rows)) for x, n in in_texts.items()}
    total = lambda bag: sum(map(weight.get, bag))
    smallest = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if smallest[a] != smallest[b] and total(bags[a] & bags[b]) >= 0.8 * total(bags[a] | bags[b]):
            old, new = max(smallest[a], smallest[b]), min(smallest[a], smallest[b])
            smallest = [new if c == old else c for c in smallest]
    assert 10 < len(set(smallest)) < 140
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == dict(enumerate(smallest))


def test_a_large_group_of_half_like_copies_needs_few_comparisons(spark, monkeypatch):
    # Made-up copies of one text, always two with the same 4 changed words: only those two are alike enough.
    rows = []
    for i in range(400):
        pick, text = random.Random(i // 2), words(110, 12)
        for place in pick.sample(range(5, 105), 4):
            text[place] = f"new{i // 2}x{place}"
        rows.append((i, " ".join([*text, f"end{i}"])))
    compared, similar_pairs = [], near_duplicates_module.similar_pairs

    def counted(pairs, texts):
        compared.append(pairs.count())
        return similar_pairs(pairs, texts)

    monkeypatch.setattr(near_duplicates_module, "similar_pairs", counted)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i, _ in rows}
    assert sum(compared) < 10 * len(rows)


def test_near_duplicates_leave_only_the_classes_on_disk(spark):
    text = "the quick brown fox jumps over the lazy dog near the old mill"
    docs = spark.createDataFrame([(2, text), (1, text), (1, text), (None, text), (3, text + " today"), (4, "?!"), (5, None), (5, None)], "doc_id long, text string")
    tables = lambda: set(Path(spark.conf.get("spark.checkpoint.dir")).glob("table-*"))
    before = tables()
    kept = without_near_duplicates(docs)
    assert len(tables() - before) == 1
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 5]


def test_every_shingle_weighs_by_its_own_number_of_documents(spark):
    # Made-up texts: a passage that 3 of 60 share, in one of them twice, and copies.
    passage = " ".join(words(12, 5))
    texts = [(i, " ".join(words(20, 500 + i)) + (f" {passage}" * (1 + (i == 2)) if i < 3 else ""), 1 + i % 3) for i in range(30)]
    bag = lambda t: Counter(tuple(t.split()[j:j + 5]) for j in range(len(t.split()) - 4))
    in_documents = Counter(x for _, t, n in texts for x in bag(t) for _ in range(n))
    expected = {i: sum(k * (1 + math.log10(60 / in_documents[x])) for x, k in bag(t).items()) for i, t, _ in texts}
    found = signed_texts(spark.createDataFrame(texts, "text_hash long, text string, copies long")).collect()
    assert {r["text_hash"]: r["weight"] for r in found} == pytest.approx(expected, rel=1e-5)


def test_texts_around_a_passage_that_some_documents_share_all_stay(spark):
    # Made-up texts: 8 of 100 share most of their words, but what is their own is rarer.
    passage = words(91, 6)
    texts = [(i, " ".join((passage if i < 8 else words(91, 700 + i)) + words(10, 900 + i))) for i in range(100)]
    kept = without_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in kept) == list(range(100))


def test_pairs_that_only_seem_to_share_an_earlier_band_are_compared(spark):
    # Made-up samples: each pair differs in the first one only, so in some pairs
    # a short hash of it is the same.
    text = " ".join(words(50, 9))
    rarity = np.ones(46, dtype=np.float32).tobytes()
    nodes = [(i, i, 46.0, [i] + [100 * (i // 2) + k for k in range(10_000, 10_000 + SAMPLES - 1)], rarity) for i in range(3000)]
    classes = similar_nodes(spark.createDataFrame(nodes, "node long, text_hash long, weight double, samples array<int>, rarity binary"),
                            spark.createDataFrame([(i, text) for i in range(3000)], "text_hash long, text string"))
    assert {r["node"]: r["class"] for r in classes.collect()} == {i: i - i % 2 for i in range(3000)}


def test_licences(spark):
    texts = [(1, "Intro\nReleased under the MIT Licence.\nmore"), (2, "This work is licensed under the GNU General Public License, version 3."), (3, "under the"), (4, None), (5, ""),
             (6, "a\n\nLicensed under the Apache License,\nVersion 2.0.\n\nb"), (7, "LICENSED UNDER CC BY-NC 4.0")]
    found = {r["doc_id"]: [x["licence"] for x in r["licences"]] for r in licence_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: ["GPL-3.0"], 3: [], 4: [], 5: [], 6: ["Apache-2.0"], 7: ["CC-BY-NC-4.0"]}


def test_licences_with_other_words_around_them(spark):
    # Made-up texts around public notices.
    gpl = """#!/usr/bin/env python
# Copyright (C) 2030 A. Nobody
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
import sys"""
    around = " ".join(words(300, 4))
    texts = [(1, "This project is licensed under the MIT License - see the LICENSE.md file for details"), (2, gpl),
             (3, f"{around} Licensed under CC BY-NC 4.0. {around} Licensed under the Apache License, Version 2.0. {around}"), (4, f"{around} under the license of {around}")]
    found = {r["doc_id"]: {x["licence"] for x in r["licences"]} for r in licence_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {1: {"MIT"}, 2: {"GPL-3.0"}, 3: {"CC-BY-NC-4.0", "Apache-2.0"}, 4: set()}


def test_empty_tables_give_empty_results(spark, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (shard_by_bytes(empty, 4), mix_sources(empty, (1, 2)), find_contamination(empty, items), near_duplicates(empty), without_near_duplicates(empty), licence_notices(empty)):
        assert result.count() == 0
        assert "odd.name" in result.columns


def test_no_items_leave_documents_clean(spark, docs, rows):
    found = find_contamination(docs, spark.createDataFrame([], "item_id long, text string"))
    assert found.where("contaminated or n_hit > 0").count() == 0 and found.count() == len(rows)
