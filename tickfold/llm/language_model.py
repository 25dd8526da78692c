"""How likely each text is, under a language model of the corpus.

A causal self-attention model (see ``attention``) reads texts as pieces of words.
It knows contexts; what it can't know is which of the countless rare words the
corpus uses.  So a word's probability is the mean of the model's and of its share
in the corpus.

1. Words are counted over all training texts, in every partition by itself first.
2. Pieces are counted from the different words.  The commonest become the model's
   units; others share a unit and divide its probability by their counts.
3. The model is fitted to all training texts: every task goes on from the same weights
   through all texts of its own, and the results are averaged by the windows behind
   them.  A short fit to ``FIRST_WINDOWS`` windows, picked evenly by hash, gives the
   weights to go on from.
4. Every text is scored in overlapping windows.  Counts of common words (at most
   ``COMMON_WORDS``) go along with the model; the few words that are left meet
   theirs in a join.
"""

from __future__ import annotations

import os
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickfold.llm import attention
from tickfold.llm.attention import BATCH, UNITS, WINDOW, Weights, descended, log_probabilities, trained, windows_of
from tickfold.llm.frames import quoted, stored

# These functions run in Python workers; ship them by value so that executors
# need only numpy, pyarrow and sentencepiece.
for _module in (sys.modules[__name__], attention):
    cloudpickle.register_pickle_by_value(_module)

FIRST_WINDOWS = 50_000
STEPS = 600
#: How far a step goes on all texts, and tasks whose weights are averaged together first.
RATE, AVERAGED = 0.002, 32
COMMON_WORDS = 400_000
#: Different words that a task counts or remembers at a time.
HELD_WORDS = 500_000
#: Bytes of text that are scored together, and windows at a time.
BLOCK, SOME_WINDOWS = 1 << 19, 512


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


@dataclass
class Pieces:
    """A vocabulary of word pieces, given by the contents of its file, and their units."""

    vocabulary: bytes
    unit: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    share: np.ndarray = field(default_factory=lambda: np.empty(0, np.float32))
    _coder: SentencePieceProcessor | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_coder": None}

    @property
    def coder(self) -> SentencePieceProcessor:
        if self._coder is None:
            self._coder = SentencePieceProcessor(model_proto=self.vocabulary)
        return self._coder

    def of(self, words: list[bytes]) -> list[list[int]]:
        # A word is text of its own, whatever stood around it.
        return [found or [self.coder.unk_id()] for found in self.coder.encode([w.decode("utf-8", "replace") for w in words], num_threads=1)]

    def set_units(self, counts: np.ndarray) -> np.ndarray:
        """Make units of the commonest pieces by their ``counts``; returns the units' counts."""
        n = len(counts)
        starts_word = np.array([self.coder.id_to_piece(i).startswith("▁") for i in range(n)])
        self.unit = np.where(starts_word, UNITS - 2, UNITS - 1).astype(np.int32)
        own = np.argsort(-counts, kind="stable")[:UNITS - 2]
        self.unit[own] = np.arange(len(own))
        of_unit = np.maximum(np.bincount(self.unit, weights=counts + 1, minlength=UNITS), 1)
        self.share = np.log((counts + 1) / of_unit[self.unit]).astype(np.float32)
        return of_unit


@dataclass
class LanguageModel:
    pieces: Pieces
    weights: Weights
    common: dict[bytes, int]
    #: The other words of the training texts (word, n).
    counts: DataFrame | None
    #: Tokens in the training texts, different ones, and texts: each ends with a token of its own.
    n_tokens: int
    n_distinct: int
    n_texts: int


def fit_language_model(texts: DataFrame, vocabulary: str | None = None, *, text_column: str = "text") -> LanguageModel:
    """A model of ``texts``.

    ``vocabulary`` is the path of a sentencepiece model that the driver can read; by default
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names.  Null texts are empty ones.  Without
    any texts all words are equally likely.
    """
    pieces = Pieces(Path(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes())
    texts = texts.select(quoted(text_column).alias("text"))
    counts = stored(texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    # The texts' ends are counted as the empty word.
    ends = F.col("word") == F.lit(b"")
    n_tokens, n_distinct, n_texts = (x or 0 for x in counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(ends, F.col("n")))).first())
    counts = counts.where(~ends)

    by_piece = np.zeros(pieces.coder.get_piece_size())
    for r in counts.mapInArrow(_count_pieces(pieces), "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect():
        by_piece[r["piece"]] = r["n"]
    by_piece[pieces.coder.eos_id()] = n_texts
    of_unit = pieces.set_units(by_piece)

    # Twice as many windows as wanted, more or less, then the first by hash.
    share = min(1.0, 2 * FIRST_WINDOWS * attention.STRIDE / max(1, by_piece.sum()))
    some = texts.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 30)) < int(share * (1 << 30)))
    windows = some.mapInArrow(_some_windows(pieces), "units array<int>").orderBy(F.xxhash64("units"), "units").limit(FIRST_WINDOWS).toArrow()["units"].combine_chunks()
    windows = windows.flatten().to_numpy().reshape(-1, WINDOW + 1)
    weights = trained(windows, min(STEPS, 50 + 5 * len(windows) // BATCH), of_unit)
    weights = fitted_to_all(texts, LanguageModel(pieces, weights, {}, None, n_tokens, n_distinct, n_texts))

    # Words are as common as the highest power of two that few enough reach.
    sizes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().orderBy(F.col("power").desc()).collect()
    least, total = 1 << 62, 0
    for r in sizes:
        total += r["count"]
        if total > COMMON_WORDS:
            break
        least = 1 << r["power"]
    common = counts.where(F.col("n") >= least).toArrow()
    return LanguageModel(pieces, weights, dict(zip(common["word"].to_pylist(), common["n"].to_pylist())), counts.where(F.col("n") < least), n_tokens, n_distinct, n_texts)


def fitted_to_all(texts: DataFrame, model: LanguageModel) -> Weights:
    """The weights of ``model`` after every one of the ``texts`` was learned from once.

    Only sums over ``AVERAGED`` tasks at a time reach the driver.
    """
    names = list(model.weights)

    def add_up(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("task")
        total = sum(n * np.frombuffer(w, np.float32).astype(np.float64) for n, w in zip(found["n"], found["weights"]))
        return pd.DataFrame({"task": found["task"].min(), "n": [found["n"].sum()], "weights": [total.tobytes()]})

    sums = (texts.mapInArrow(_fit(model), "n long, weights binary").withColumn("task", F.spark_partition_id())
            .groupBy(F.floor(F.col("task") / AVERAGED)).applyInPandas(add_up, "task int, n long, weights binary").orderBy("task").collect())
    if not sums:
        return model.weights
    mean = sum(np.frombuffer(r["weights"]) for r in sums) / sum(r["n"] for r in sums)
    ends = np.cumsum([model.weights[k].size for k in names])
    return {k: part.astype(np.float32).reshape(model.weights[k].shape) for k, part in zip(names, np.split(mean, ends[:-1]))}


def log_likelihoods(docs: DataFrame, model: LanguageModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The logarithm (base 10) of the probability of each text of ``docs``.

    Returns a row for each, repeated ones too: the id, ``n_tokens`` (its words and one
    end), ``n_known`` (those that the training texts have), ``base_score`` (by the
    counts of words alone, one added to each) and ``score`` (by the model).  Null and
    empty texts are a mere end.
    """
    row_id = docs.select(quoted(id_column)).schema[0]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), quoted(id_column).alias("id"), quoted(text_column).alias("text"))
    parts = rows.mapInArrow(_score(replace(model, counts=None)), f"row long, id {row_id.dataType.simpleString()}, word binary, n_tokens long, n_known long, base double, score double")
    # A rare word counted as unknown so far; its count tells how much to add.
    n, floor = F.coalesce("n", F.lit(0)), 1 / (model.n_tokens + model.n_distinct + 1)
    rare, model_p = F.col("n").isNotNull(), F.pow(F.lit(10.0), "score")
    more = F.log10((model_p + (n + 1) * floor) / (model_p + floor))
    met = parts.join(model.counts, "word", "left")
    return met.groupBy("row").agg(
        F.first("id", ignorenulls=True).alias(id_column), F.sum("n_tokens").alias("n_tokens"), F.sum(F.when(rare, 1).otherwise(F.col("n_known"))).cast("long").alias("n_known"),
        F.sum(F.when(rare, F.log10(n + 1)).otherwise(F.col("base"))).alias("base_score"),
        F.sum(F.when(rare, more).when(F.col("n_tokens") > 0, F.col("score")).otherwise(0)).alias("score")).drop("row")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: Counter[bytes] = Counter()

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch["text"]:
            found.update(words_of(text.as_py()))
            found[b""] += 1
            if len(found) > HELD_WORDS:
                yield out()
                found.clear()
    yield out()


def _count_pieces(pieces: Pieces):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(pieces.coder.get_piece_size())
        for batch in batches:
            found = pieces.of(batch["word"].to_pylist())
            n = np.repeat(batch["n"].to_numpy(), [len(x) for x in found])
            counts += np.bincount(np.array([i for x in found for i in x], dtype=np.int64), weights=n, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used].astype(np.int64))], ["piece", "n"])
    return run


def _some_windows(pieces: Pieces):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"]:
                ids = [i for word in pieces.of(words_of(text.as_py())) for i in word] + [pieces.coder.eos_id()]
                windows = windows_of(pieces.unit[ids])[0]
                flat = pa.array(np.ascontiguousarray(windows).ravel(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(np.arange(len(windows) + 1, dtype=np.int32) * (WINDOW + 1), flat)], ["units"])
    return run


class _Words:
    """Pieces and counts of the words seen so far, as flat arrays by the word's number."""

    def __init__(self, model: LanguageModel):
        self.model, self.number = model, {b"": 0}
        self.size, self.n = np.array([1]), np.array([model.n_texts])
        self.ids = np.array([model.pieces.coder.eos_id()])

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """The number of each word."""
        if len(self.number) > HELD_WORDS:
            self.__init__(self.model)
        if new := list(set(words).difference(self.number)):
            found = self.model.pieces.of(new)
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.size = np.concatenate([self.size, [len(x) for x in found]])
            self.ids = np.concatenate([self.ids, [i for x in found for i in x]])
            self.n = np.concatenate([self.n, [self.model.common.get(w, 0) for w in new]])
        return np.fromiter(map(self.number.__getitem__, words), dtype=np.int64, count=len(words))

    def pieces(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of the numbered words one after another, and where each word begins."""
        sizes = self.size[numbers]
        begins = np.cumsum(sizes) - sizes
        first = (np.cumsum(self.size) - self.size)[numbers]
        return self.ids[np.arange(sizes.sum()) + np.repeat(first - begins, sizes)], begins


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, about ``BLOCK`` bytes of text at a time."""
    for batch in batches:
        size, start = 0, 0
        for i in range(batch.num_rows):
            size += len(batch["text"][i].as_py() or "")
            if size > BLOCK or i == batch.num_rows - 1:
                yield batch.slice(start, i + 1 - start)
                size, start = 0, i + 1


def _fit(model: LanguageModel):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        words = _Words(model)
        for block in _blocks(batches):
            _, _, ids, _, _, ends = _read(block, words)
            units = model.pieces.unit[ids]
            found = np.concatenate([windows_of(units[a:b], WINDOW)[0] for a, b in zip(np.append(0, ends[:-1]), ends)])
            yield from (found[i:i + BATCH] for i in range(0, len(found), BATCH))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0

        def counted() -> Iterator[np.ndarray]:
            nonlocal n
            for batch in windows(batches):
                n += len(batch)
                yield batch

        weights = descended(model.weights, counted(), lambda step: RATE * min(1, step / 50))
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([b"".join(w.tobytes() for w in weights.values())], pa.binary())], ["n", "weights"])
    return run


def _score(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(model)
        for block in _blocks(batches):
            yield _scored(block, words)
    return run


def _read(batch: pa.RecordBatch, known: _Words) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts of ``batch`` and their numbers, all pieces, how many words each text has,
    and where each word's pieces begin and each text's end."""
    texts = [[*words_of(t), b""] for t in batch["text"].to_pylist()]
    words = [w for t in texts for w in t]
    numbers = known.look_up(words)
    ids, begins = known.pieces(numbers)
    lengths = np.array([len(t) for t in texts])
    return words, numbers, ids, lengths, begins, np.append(begins, len(ids))[np.cumsum(lengths)]


def _scored(batch: pa.RecordBatch, known: _Words) -> pa.RecordBatch:
    """A row for each text of ``batch`` with its sums, and one for each rare word in it."""
    model = known.model
    words, numbers, ids, lengths, begins, ends = _read(batch, known)
    units = model.pieces.unit[ids]
    parts = [windows_of(units[a:b]) for a, b in zip(np.append(0, ends[:-1]), ends)]
    windows, first = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    found = np.concatenate([log_probabilities(model.weights, windows[i:i + SOME_WINDOWS], first[i:i + SOME_WINDOWS]) for i in range(0, len(windows), SOME_WINDOWS)])
    # Leave out what fills up each text's last window.
    scored = np.array([(WINDOW - p[1]).sum() for p in parts])
    n_units = np.diff(np.append(0, ends))
    real = np.arange(len(found)) - np.repeat(np.cumsum(scored) - scored, scored) < np.repeat(n_units, scored)
    by_word = np.add.reduceat(found[real].astype(np.float64) + model.pieces.share[ids], begins) / np.log(10)

    n, total = known.n[numbers], model.n_tokens + model.n_distinct + 1
    base = np.log10((n + 1) / total)
    score = np.log10((10 ** by_word + 10 ** base) / 2)
    at = np.cumsum(lengths) - lengths
    sums = [np.add.reduceat(x, at) for x in (n > 0, base, score)]
    rare = np.flatnonzero(n == 0) if model.n_tokens else np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(lengths)), lengths)[rare]
    rows = batch["row"].to_numpy()
    none = np.zeros(len(rare))
    # No word has a space in it, so the texts' own rows meet no count.
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([rows, rows[owner]])), pa.concat_arrays([batch["id"], pa.nulls(len(rare), batch["id"].type)]),
        pa.array([b" %d" % r for r in rows] + [words[i] for i in rare], pa.binary()), pa.array(np.concatenate([lengths, none]).astype(np.int64)),
        pa.array(np.concatenate([sums[0], none]).astype(np.int64)), pa.array(np.concatenate([sums[1], none])), pa.array(np.concatenate([sums[2], by_word[rare]]))],
        ["row", "id", "word", "n_tokens", "n_known", "base", "score"])
