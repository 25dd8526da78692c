"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import STAGES

STAGE = dict(STAGES)
PASSAGE = " ".join(f"item{i}" for i in range(20))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with copies and a benchmark passage; extra columns are named like those that stages add."""
    pick = random.Random(2)
    text = lambda: " ".join(pick.choice("abcdefgh") * pick.randint(1, 4) for _ in range(60))
    rows = [(i, text(), "en", f"s{i % 3}") for i in range(60)]
    rows += [(100, rows[7][1], "en", "s0"), (101, rows[8][1] + " more", "en", "s1"), (102, f"{PASSAGE} and more", "en", "s2"), (103, None, None, None), (104, "", "en", "s0")]
    return spark.createDataFrame([(*r, len(r[1] or ""), f"kept {r[0]}", r[0] * 2, "x") for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, size string, n_words long, `odd.name` string")


@pytest.fixture(scope="module")
def folder(spark):
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/pipeline-tables"
    spark.createDataFrame([("b1", PASSAGE)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name,gone", [("near-duplicates", {100, 101}), ("benchmark decontamination", {102})])
def test_filters_drop_what_they_should_and_keep_other_columns(spark, docs, folder, name, gone):
    kept = STAGE[name](spark, docs, folder)
    assert kept.schema.names == docs.schema.names
    assert {tuple(r) for r in kept.collect()} == {tuple(r) for r in docs.collect() if r["doc_id"] not in gone}


def test_mixing_keeps_the_other_columns_with_their_documents(spark, docs, folder):
    before = {r["doc_id"]: r for r in docs.collect()}
    mixed = STAGE["source mixing"](spark, docs, folder).collect()
    assert mixed and all((r["size"], r["n_words"], r["odd.name"]) == (before[r["doc_id"]]["size"], before[r["doc_id"]]["n_words"], "x") for r in mixed)
    assert all(r["n_chars"] == len(r["text"]) and before[r["doc_id"]]["text"].startswith(r["text"]) for r in mixed if r["text"] is not None)
