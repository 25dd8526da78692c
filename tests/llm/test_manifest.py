"""Merkle proofs against plain Python on made-up rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickfold.llm.manifest import FANOUT, fold, row_digest, siblings, with_proofs


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """The root of ``nodes`` and the siblings of each, level by level."""
    proofs, above = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        for i, at in enumerate(above):
            run = runs[at // FANOUT]
            proofs[i] += "".join(run[:at % FANOUT] + run[at % FANOUT + 1:])
        nodes, above = [sha("".join(r)) for r in runs], [at // FANOUT for at in above]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, "b": 9, None: 1}, {"a": 1300, "é": 512, "b": 513, None: 70, "": 64}])
def test_proofs_match_plain_python(spark, sizes):
    rows = [(n, lang, f"{lang}-{n}", "kept") for lang, size in sizes.items() for n in range(size)]
    rows += [(0, "a", "a-0", "kept")] * 2
    leaves = spark.createDataFrame(rows, "id long, lang string, value string, root string").repartition(7).withColumn("leaf", row_digest(F.col("value")))
    trees = defaultdict(list)
    for n, lang, value, _ in rows:
        trees[lang].append((n, sha(f"{len(value.encode())}:{value}")))
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    tops = {lang: climb([leaf for _, leaf in sorted(trees[lang])]) for lang in order}
    root, upper = climb([tops[lang][0] for lang in order])
    expected = sorted((n, lang or "-", leaf, tops[lang][0], root, proof + upper[i]) for i, lang in enumerate(order)
                      for (n, leaf), proof in zip(sorted(trees[lang]), tops[lang][1]))
    proved = with_proofs(leaves, "lang", "id")
    assert proved.columns == ["id", "lang", "value", "leaf", "subroot", "root", "proof"]
    found = proved.select("id", "lang", "leaf", "subroot", "root", siblings(proved["proof"]).alias("s"), fold(proved["leaf"], proved["proof"]).alias("f")).collect()
    assert sorted((r["id"], r["lang"] or "-", r["leaf"], r["subroot"], r["root"], r["s"]) for r in found) == expected
    assert {r["f"] for r in found} == {root}


def test_changed_rows_lead_to_another_root(spark):
    leaves = spark.range(700).withColumn("leaf", row_digest(F.col("id"), F.lit(None)))
    proved = with_proofs(leaves.withColumn("g", F.lit("x")), "g", "id")
    wrong = fold(row_digest(F.col("id") + 1, F.lit(None)), F.col("proof"))
    assert proved.where(wrong == F.col("root")).count() == 0


def test_row_digests_tell_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "abc"), ("-", "abc"), ("é", None)], "x string, y string")
    found = [r[0] for r in rows.select(row_digest(F.col("x"), F.col("y"))).collect()]
    assert found == [sha(t) for t in ("2:ab1:c", "1:a2:bc", "-3:abc", "1:-3:abc", "2:é-")]


def test_no_rows_have_no_root(spark):
    leaves = spark.createDataFrame([], "id long, lang string, leaf string")
    assert with_proofs(leaves, "lang", "id").count() == 0
