"""The language model on small made-up texts, against plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tickfold.llm import attention as A
from tickfold.llm import language_model as L


def test_every_unit_is_scored_once_and_sees_only_the_past():
    weights, pick = A.new_weights(), np.random.default_rng(2)
    for n in (1, 5, A.WINDOW, A.WINDOW + 1, 200):
        units = pick.integers(A.UNITS, size=n)
        windows, first = A.windows_of(units)
        assert (A.WINDOW - first).sum() >= n
        whole = A.log_probabilities(weights, windows, first)[:n]
        changed = units.copy()
        changed[-1] = (changed[-1] + 1) % A.UNITS
        assert np.allclose(whole[:-1], A.log_probabilities(weights, A.windows_of(changed)[0], first)[:n - 1], atol=1e-5)
        seen = np.concatenate([w[1:][f:] for w, f in zip(windows, first)])[:n]
        assert (seen == units).all()


def test_probabilities_add_up_to_one():
    opening = A.windows_of(np.array([7, 8, 9]))[0]
    windows = np.repeat(opening, A.UNITS, axis=0)
    windows[:, 4] = np.arange(A.UNITS)
    found = A.log_probabilities(A.new_weights(), windows, np.full(len(windows), 3)).reshape(len(windows), -1)[:, 0]
    assert abs(np.exp(found).sum() - 1) < 1e-4


def test_gradients_match_small_steps():
    weights = {k: v.astype(np.float64) for k, v in A.new_weights(3).items()}
    windows = np.random.default_rng(1).integers(A.UNITS, size=(4, A.WINDOW + 1))
    loss = lambda: -A.log_probabilities(weights, windows, np.zeros(4, int)).astype(np.float64).mean()
    found = A._gradients(weights, windows)
    for name, value in weights.items():
        at = np.unravel_index(np.abs(found[name]).argmax(), value.shape)
        before, step = value[at], 1e-4
        value[at] = before + step
        up = loss()
        value[at] = before - step
        assert abs((up - loss()) / (2 * step) - found[name][at]) < 0.01 * abs(found[name][at]) + 1e-6, name
        value[at] = before


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of two made-up tongues, with odd ones."""
    pick = random.Random(1)
    tongues = [["ka", "lo", "mi", "ten", "su"], ["Über", "graf", "stein", "el", "ach"]]
    word = lambda t: "".join(pick.choice(tongues[t]) for _ in range(pick.randint(1, 3)))
    found = [(i, " ".join(word(i % 2) for _ in range(pick.randint(5, 120)))) for i in range(300)]
    return found + [(300, None), (301, ""), (302, " \t\n"), (303, "x" * 50_000), (304, "ka lo mi\x1cten KA"), (305, "ka " * 20_000), (None, "ka"), (5, found[5][1]), (5, found[5][1])]


@pytest.mark.parametrize("common", [400_000, 10])
def test_counts_match_plain_python_and_contexts_help(spark, texts, common, monkeypatch):
    monkeypatch.setattr(L, "COMMON_WORDS", common)
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in texts], "doc_id long, text string, score double").repartition(4)
    trained_on = [t for i, t in texts if i is not None and i % 3]
    found = L.log_likelihoods(docs, L.fit_language_model(docs.where("doc_id % 3 <> 0"))).collect()
    words = lambda t: [*(t or "").encode().lower().split(), b""]
    counts = Counter(w for t in trained_on for w in words(t))
    size = sum(counts.values()) + len(counts) + 1
    expected = sorted((-1 if i is None else i, len(words(t)), sum(w in counts for w in words(t)), round(sum(math.log10((counts[w] + 1) / size) for w in words(t)), 6)) for i, t in texts)
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in found) == expected
    held_out = [r for r in found if r["doc_id"] is not None and r["doc_id"] < 300 and r["doc_id"] % 3 == 0]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in found)


def test_texts_beyond_the_first_windows_teach_the_model_too(spark, texts, monkeypatch):
    monkeypatch.setattr(L, "FIRST_WINDOWS", 1)
    docs = spark.createDataFrame(texts[:300], "doc_id long, text string").repartition(2)
    many = docs.where("doc_id % 3 <> 0").crossJoin(spark.range(30)).select("text")
    total = lambda: sum(r["score"] for r in L.log_likelihoods(docs.where("doc_id % 3 = 0"), L.fit_language_model(many)).collect())
    fitted = total()
    monkeypatch.setattr(L, "fitted_to_all", lambda texts, model: model.weights)
    assert fitted > total()


def test_nothing_to_learn_from_and_nothing_to_score(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    model = L.fit_language_model(docs.limit(0))
    assert [(r["n_tokens"], r["n_known"], r["base_score"]) for r in L.log_likelihoods(docs, model).collect()] == [(3, 0, 0.0)]
    assert L.log_likelihoods(docs.limit(0), model).count() == 0
