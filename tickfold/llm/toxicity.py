"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, and one that
adds what toxic text repeats and ordinary text lacks.  Every document is cut into windows of a few words, and each window is
compressed with both.  Windows that get shorter with the toxic dictionary
speak for toxicity; thresholds calibrated on other labelled documents turn
them into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.llm.frames import quoted, without

WINDOW_WORDS = 12
#: Bytes that the toxic dictionary must save for a window to count.
THRESHOLDS = (1, 2, 4)
PIECE_LENGTHS = (5, 6, 8, 11)
#: Bounds of the two dictionaries.
TOXIC_BYTES = ORDINARY_BYTES = 32768
#: A piece is toxic if it is at least this many times as frequent there.
LEAST_RATIO = 8.0


def windows(text: str | None) -> list[bytes]:
    words = (text or "").split()
    return [f" {' '.join(words[i:i + WINDOW_WORDS])} ".encode("utf-8", "surrogatepass") for i in range(0, len(words), WINDOW_WORDS)]


def pieces(text: str) -> set[str]:
    """The words of a text with a space on either side, and their beginnings."""
    found = set()
    for word in set(text.split()):
        word = f" {word} "
        found.add(word)
        found.update(word[:k] for k in PIECE_LENGTHS if k < len(word))
    return found


def toxic_content(toxic: Iterable[str], ordinary: Iterable[str]) -> bytes:
    """Pieces that toxic texts have far more often than ordinary ones, the
    most telling last.

    The log-likelihood ratio of a piece must exceed what chance gives the
    best of as many pieces."""
    toxic, ordinary = list(toxic), list(ordinary)
    a, b = Counter(p for t in toxic for p in pieces(t)), Counter(p for t in ordinary for p in pieces(t))
    n, m = len(toxic), max(len(ordinary), 1)
    repeated = {p: x for p, x in a.items() if x > 2}
    telling = []
    for piece, x in repeated.items():
        y = b[piece]
        if x / n > LEAST_RATIO * (y + 0.5) / m:
            expected = (x + y) / (n + m)
            g2 = 2 * (x * math.log(x / n / expected) + (y * math.log(y / m / expected) if y else 0))
            if g2 > 2 * math.log(len(repeated)):
                telling.append((g2, piece))
    content = ""
    for _, piece in sorted(telling, reverse=True):
        if piece not in content:
            if len((piece + content).encode("utf-8", "surrogatepass")) > TOXIC_BYTES:
                break
            content = piece + content
    return content.encode("utf-8", "surrogatepass")


def ordinary_content(ordinary: list[str]) -> bytes:
    """What a trained dictionary keeps of ordinary windows; the windows
    themselves where there are too few to train on."""
    samples = [w for t in ordinary for w in windows(t)]
    try:
        trained = zstandard.train_dictionary(ORDINARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-ORDINARY_BYTES:] or b" " * 8
    # The text follows the entropy tables, which end with these repeat offsets.
    offsets = b"".join(i.to_bytes(4, "little") for i in (1, 4, 8))
    return trained[trained.find(offsets) + len(offsets):]


@lru_cache(maxsize=4)
def compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, strategy=zstandard.STRATEGY_BTLAZY2, min_match=4, search_log=5, hash_log=16, chain_log=16, window_log=17,
        write_content_size=False, write_dict_id=False)
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=settings)


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = ()

    def evidence(self, text: str | None) -> list[float]:
        """Bytes saved per window, and the shares of windows beyond each threshold."""
        plain, toxic = compressor(self.ordinary).compress, compressor(self.toxic + self.ordinary).compress
        saved = [len(plain(w)) - len(toxic(w)) for w in windows(text)] or [0]
        return [sum(saved) / len(saved), *(sum(s >= t for s in saved) / len(saved) for t in THRESHOLDS), 1.0]

    def score(self, text: str | None) -> float:
        odds = float(np.dot(self.evidence(text), self.weights))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.01, steps: int = 50) -> tuple[float, ...]:
    """Logistic regression by Newton steps; ``weight`` undoes uneven sampling."""
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + penalty * w
        bend = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        w -= step * min(1.0, 5.0 / max(float(np.abs(step).max()), 1e-12))
    return tuple(float(v) for v in w)


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, sample: int = 3000, longest: int = 20_000, id_column: str = "doc_id",
                 text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Learn from at most ``sample`` labelled documents per class, picked by a
    hash of their id, that have at most ``longest`` bytes.

    Both bounds only limit what is learned from; scoring covers whole texts of
    every length.  Two thirds of the sample train the dictionaries and the rest
    calibrates.  Without labels of both kinds the score is the share of toxic
    labels, a half if there are none.
    """
    marked = (labels.select(quoted(id_column).alias("id"), quoted(label_column).cast("int").alias("label"))
              .where("id is not null and label in (0, 1)").dropDuplicates(["id"]))
    order = F.xxhash64("id", F.lit("sample"))
    picked = marked.where("label = 1").orderBy(order).limit(sample).unionAll(marked.where("label = 0").orderBy(order).limit(sample))
    rows = (docs.select(quoted(id_column).alias("id"), quoted(text_column).alias("text")).where(F.octet_length("text") <= longest)
            .join(F.broadcast(picked), "id").select("text", "label", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(3)).alias("fold"))
            .orderBy(F.xxhash64("text")).collect())
    totals = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    known = {c: [r for r in rows if r["label"] == c] for c in (0, 1)}
    if not known[0] or not known[1]:
        share = (totals.get(1, 0) + 0.5) / (sum(totals.values()) + 1)
        return ToxicityModel(b" " * 8, b"", (0.0,) * (1 + len(THRESHOLDS)) + (math.log(share / (1 - share)),))
    train = {c: [r["text"] for r in known[c] if r["fold"]] for c in (0, 1)}
    model = ToxicityModel(ordinary_content(train[0]), toxic_content(train[1], train[0]))
    held = [r for r in rows if not r["fold"]] or rows
    x, y = np.array([model.evidence(r["text"]) for r in held]), np.array([r["label"] for r in held], dtype=float)
    weight = np.array([totals[r["label"]] / len(known[r["label"]]) for r in held])
    return ToxicityModel(model.ordinary, model.toxic, calibrate(x, y, weight / weight.mean()))


def with_toxicity(docs: DataFrame, model: ToxicityModel, *, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic.

    Null and empty texts have no windows and get the score of none.  A column
    of that name is replaced.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.select(*without(docs, [score_column]), score(quoted(text_column)).alias(score_column))
