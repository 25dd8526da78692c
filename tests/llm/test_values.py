"""Classifiers, neighbours, URL lists and pseudonyms on small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from tickfold.llm.neighbours import nearest_neighbours
from tickfold.llm.pseudonyms import permute_number, permute_text, pseudonymise
from tickfold.llm.quality import fit_quality, with_quality
from tickfold.llm.toxicity import fit_toxicity, toxic_content, with_toxicity
from tickfold.llm.url_lists import check_urls


def test_neighbours_match_all_pairs(spark):
    """Made-up vectors with many equal ones and unusable ones."""
    random_ = np.random.default_rng(5)
    base = random_.normal(size=(900, 16)).round(3)
    base[:200] = base[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(base)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [1.0] * 15 + [None]), (2060, [float("nan")] * 16), (2080, [1.0, 2.0]), (None, [1.0] * 16), (40, rows[40][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), 20).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(found) == set(range(0, 900, 20))
    hits = 0
    for q, got in found.items():
        scores = base @ base[q]
        best = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:20]
        assert sorted(got) == list(range(1, 21))
        assert all(abs(s - scores[i]) < 1e-9 and i != q for i, s in got.values())
        assert [(-s, i) for i, s in got.values()] == sorted((-s, i) for i, s in got.values())
        hits += len({i for i, _ in got.values()} & {i for _, i in best})
    assert hits >= 0.9 * 20 * len(found)
    assert [i for i, _ in found[0].values()] == list(range(1, 21))


def test_neighbours_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [0.9, 9.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest_neighbours(table, table.where("vec_id = 0"), 20).collect()] == [(0, 1, 2, 0.9), (0, 2, 1, 0.5)]
    assert nearest_neighbours(table.limit(0), table.limit(0), 20).count() == 0


def made_up_texts(n: int):
    """Made-up prose; a third gets marked words, another third repeats itself."""
    pick = random.Random(3)
    syllables = ["ta", "re", "mi", "son", "el", "du", "ker", "pa", "li", "no"]
    word = lambda: "".join(pick.choice(syllables) for _ in range(pick.randint(1, 4)))
    for i in range(n):
        text = [word() for _ in range(pick.randint(40, 200))]
        if i % 3 == 1:
            text = [pick.choice(["grumblewort", "vexnoodle", "sourclod"]) if pick.random() < 0.06 else w for w in text]
        if i % 3 == 2:
            text = text[:3] * 40
        yield i, " ".join(text).capitalize() + ".", int(i % 3 != 2), int(i % 3 == 1)


def test_classifiers_on_held_out_texts(spark):
    rows = list(made_up_texts(900))
    docs = spark.createDataFrame([(i, t) for i, t, *_ in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q, x) for i, _, q, x in rows if i % 2] + [(None, 1, 1), (3, None, None), (9999, 1, 0)], "doc_id long, quality int, toxic int")
    quality = {r["doc_id"]: r["score"] for r in with_quality(docs, fit_quality(docs, labels)).collect()}
    toxicity = {r["doc_id"]: r["score"] for r in with_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    held = [r for r in rows if r[0] % 2 == 0]
    assert np.mean([(quality[i] >= 0.3) == q for i, _, q, _ in held]) > 0.97
    assert np.mean([(toxicity[i] >= 0.7) == x for i, _, _, x in held]) > 0.95
    assert all(0 <= s <= 1 for s in (*quality.values(), *toxicity.values())) and len(toxicity) == len(quality) == 902


def test_all_telling_words_are_learned():
    """Made-up words: each of 400 is in 30 of the toxic texts and no other."""
    telling = [f"{i:03d}grumble" for i in range(400)]
    toxic = [" ".join(telling[(i // 30 * 40 + k) % 400] for k in range(40)) for i in range(300)]
    content = toxic_content(toxic, ["plain words of no interest"] * 300).decode()
    assert all(f" {word} " in content for word in telling)


def test_classifiers_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r["score"] for r in with_quality(docs, fit_quality(docs, none)).collect()] == [0.5, 0.5]
    assert [r["score"] for r in with_toxicity(docs, fit_toxicity(docs, none)).collect()] == [0.5, 0.5]


def test_lists_apply_as_of_the_fetch(spark):
    day = lambda d: datetime(2030, 1, d)
    changes = spark.createDataFrame([
        ("spam", "Bad.example", day(5), True), ("spam", "bad.example", day(10), False), ("spam", "bad.example", day(20), True),
        ("ads", "http://ok.example/ads/", day(1), True), ("spam", "both.example", day(3), True), ("spam", "both.example", day(3), False), (None, "x.example", day(1), True)],
        "list_name string, entry string, changed_at timestamp, listed boolean")
    asked = [("http://bad.example/x", 4, []), ("http://bad.example/x", 5, ["spam"]), ("https://user@www.BAD.example.:8080/?q=1", 9, ["spam"]), ("http://bad.example", 10, []),
             ("http://bad.example", 25, ["spam"]), ("http://notbad.example", 25, []), ("http://ok.example/ads/1?x", 2, ["ads"]), ("http://ok.example/adsense", 2, []),
             ("http://ok.example//ads", 2, ["ads"]), ("http://both.example", 4, []), (None, 4, []), ("", 4, []), ("http://x.example", 4, [])]
    captures = spark.createDataFrame([(i, u, day(d), "z") for i, (u, d, _) in enumerate(asked)] * 2, "id long, url string, fetched_at timestamp, lists string")
    found = check_urls(captures, changes).collect()
    assert len(found) == 2 * len(asked)
    assert all(r["lists"] == asked[r["id"]][2] for r in found)


def test_permutations_are_one_to_one(spark):
    numbers = spark.range(5000).select(permute_number(F.col("id"), 5000, "k").alias("n"))
    assert sorted(r["n"] for r in numbers.collect()) == list(range(5000))
    texts = spark.range(10_000).select(permute_text(F.lpad(F.col("id").cast("string"), 4, "0"), "k").alias("t"))
    assert {r["t"] for r in texts.collect()} == {f"{i:04d}" for i in range(10_000)}


def test_pseudonyms_keep_form_and_links(spark):
    """All values are made up; the card numbers are public test numbers."""
    text = "Card 4111 1111 1111 1111, not 4111 1111 1111 1112; born 1984-02-29, not 1985-02-29; host 10.0.0.1, not 300.1.1.1; jo.doe7@mail.example."
    docs = spark.createDataFrame([(1, text), (2, "4111 1111 1111 1111"), (3, None), (4, "nothing here"), (5, "")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in pseudonymise(docs, "a key").collect()}
    assert {i: r["n_replaced"] for i, r in found.items()} == {1: 4, 2: 1, 3: 0, 4: 0, 5: 0}
    assert found[3]["text"] is None and found[4]["text"] == "nothing here" and found[5]["text"] == ""
    card = found[2]["text"]
    digits = [int(c) for c in card if c != " "]
    assert card != "4111 1111 1111 1111" and [len(p) for p in card.split()] == [4] * 4
    assert sum(digits[1::2]) + sum(2 * d - 9 * (d > 4) for d in digits[::2]) == 10 * ((sum(digits[1::2]) + sum(2 * d - 9 * (d > 4) for d in digits[::2])) // 10)
    new = found[1]["text"]
    assert new.startswith(f"Card {card}, not 4111 1111 1111 1112; born ") and ", not 1985-02-29; host " in new and ", not 300.1.1.1; " in new
    datetime.strptime(new.split("born ")[1][:10], "%Y-%m-%d")
    assert new.endswith("@mail.example.") and "jo.doe7" not in new
    assert pseudonymise(docs, "another").where("doc_id = 2").first()["text"] != card


def test_cards_next_to_other_numbers(spark):
    """The card numbers are public test numbers; all else is made up."""
    card = "4111 1111 1111 1111"
    texts = ["{}", "{} 737", "{} 05/27", "12 {}", "0527 {} 737", "{} {}", "{} 10.0.0.1", "{} 1984-02-29", "no. 77-{}-123 4567 89"]
    lists = [" ".join(str(n) for n in range(10, 400)), "1234 " * 3000]
    rows = [(i, t.replace("{}", card)) for i, t in enumerate(texts)] + [(100, lists[0]), (101, lists[1]), (102, "378282246310005 1234"), (103, "3782 822463 10005 1234")]
    found = {r["doc_id"]: r for r in pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "a key").collect()}
    new = found[0]["text"]
    assert new != card
    for i, text in enumerate(texts):
        if i in (6, 7):
            assert found[i]["text"].startswith(f"{new} ") and found[i]["text"] != text.replace("{}", new) and found[i]["n_replaced"] == 2
        else:
            assert found[i]["text"] == text.replace("{}", new) and found[i]["n_replaced"] == text.count("{}")
    assert found[100]["text"] == lists[0] and found[100]["n_replaced"] == 0
    assert found[102]["text"].endswith(" 1234") and found[102]["n_replaced"] == found[103]["n_replaced"] == 1
    assert found[102]["text"].replace(" ", "") == found[103]["text"].replace(" ", "")
