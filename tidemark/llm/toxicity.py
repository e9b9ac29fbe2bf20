"""Toxicity scores from logistic regression on hashed words, word pairs and skip-grams.

The model is fitted with the FTRL-proximal rule: every coordinate has a learning rate of its own,
and an L1 penalty keeps the weights of uninformative features at exactly zero. What
remains is a short list of weights that travels to every task with the scoring job.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.word_keys import WordKeys, joined_keys, words_of

# (words, distance between them): single words, adjacent pairs, and pairs with one word between.
WORD_GRAMS = ((1, 1), (2, 1), (2, 2))


@dataclass(frozen=True)
class Settings:
    """Fitting parameters. ``most_rows`` bounds the expected number of training rows of each class."""

    most_rows: int = 8_000
    bits: int = 22
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 12.0
    l2: float = 0.1
    rounds: int = 6


@dataclass(frozen=True)
class Weights:
    """Sparse weights of a fitted model; ``index`` is sorted. ``classes`` counts the classes it was fitted on."""

    bits: int
    bias: float
    index: np.ndarray
    value: np.ndarray
    classes: int

    def table(self) -> np.ndarray:
        out = np.zeros(1 << self.bits, np.float32)
        out[self.index] = self.value
        return out


def text_features(text: str | None, known: WordKeys, bits: int) -> np.ndarray:
    """Indices of a text's word grams, repeats included; case does not matter."""
    keys = known.of(words_of((text or "").lower().encode("utf-8", "replace")))
    grams = [joined_keys(keys, size, gap) ^ np.uint64(0xC2B2AE3D27D4EB4F * i & (1 << 64) - 1) for i, (size, gap) in enumerate(WORD_GRAMS)]
    return (np.concatenate(grams) >> np.uint64(64 - bits)).astype(np.int64)


def fit_rows(rows: Sequence[np.ndarray], toxic: Sequence[int], settings: Settings) -> Weights:
    """Fits the model on rows of distinct feature indices, visited in the same shuffled orders each time."""
    y = np.asarray(toxic, float)
    share = min(max(y.mean() if len(y) else 0.5, 1e-3), 1 - 1e-3)
    row_weight = np.where(y > 0, 0.5 / share, 0.5 / (1 - share))
    z, n = np.zeros(1 << settings.bits), np.zeros(1 << settings.bits)
    bias, bias_n = 0.0, 0.0
    rng = np.random.default_rng(0)

    def weights(at: np.ndarray) -> np.ndarray:
        own = z[at]
        return np.where(np.abs(own) > settings.l1, (np.sign(own) * settings.l1 - own) / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2), 0.0)

    for _ in range(settings.rounds):
        for i in rng.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            p = 1 / (1 + np.exp(-min(max(w.sum() + bias, -35), 35)))
            g = (p - y[i]) * row_weight[i]
            before = n[at]
            z[at] += g - (np.sqrt(before + g * g) - np.sqrt(before)) / settings.alpha * w
            n[at] = before + g * g
            bias_n += g * g
            bias -= settings.alpha * g / (settings.beta + bias_n**0.5)
    index = np.flatnonzero(np.abs(z) > settings.l1)
    return Weights(settings.bits, float(bias), index, weights(index).astype(np.float32), len(set(toxic)))


def score_text(text: str | None, known: WordKeys, table: np.ndarray, model: Weights) -> float:
    at = text_features(text, known, model.bits)
    at = np.unique(at[table[at] != 0])
    return float(1 / (1 + np.exp(-min(max(float(table[at].sum()) + model.bias, -35.0), 35.0))))


def fit(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Weights:
    """Fits the model on the ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) mark; other labels do not count.

    At most about ``settings.most_rows`` rows of each class are used, chosen by a hash of their id. Texts
    are turned into feature indices in parallel, and one task of that bounded size runs the updates.
    Without any labels the model scores every text 0.5.
    """
    labels = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    have = dict(labels.groupBy("toxic").count().collect())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    share = F.lit(0.0)
    for toxic, n in have.items():
        share = F.when(F.col("toxic") == toxic, F.lit(min(1.0, settings.most_rows / n))).otherwise(share)
    chosen = F.broadcast(labels.where(draw < share))  # bounded by most_rows
    sample = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(chosen, "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordKeys()
        for batch in batches:
            found = [np.unique(text_features(t.as_py(), known, settings.bits)).astype(np.int32) for t in batch.column(1)]
            columns = [batch.column(0), batch.column(2), pa.array(found, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "toxic", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = []
        for batch in batches:
            seen += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), (x.values.to_numpy() for x in batch.column(2)))
        seen.sort(key=lambda r: (r[0] is None, r[0], r[1], len(r[2])))
        model = fit_rows([r[2] for r in seen], [r[1] for r in seen], settings)
        index, value = [-2, -1, *model.index.tolist()], [model.classes, model.bias, *model.value.tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(index, pa.int64()), pa.array(value, pa.float64())], ["index", "value"])

    ready = sample.mapInArrow(features, "doc_id long, toxic int, features array<int>").repartition(1)
    found = ready.mapInArrow(learn, "index long, value double").toArrow().sort_by("index")
    index, value = found.column("index").to_numpy(), found.column("value").to_numpy()
    return Weights(settings.bits, float(value[1]), index[2:], value[2:].astype(np.float32), int(value[0]))


def text_score(text: Column, model: Weights) -> Column:
    """Score of a text column, 0 to 1 and higher for toxic texts.

    Whole texts are read; null and empty ones have the score of a text without known features.
    """

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, table = WordKeys(), model.table()
        for array in arrays:
            yield pa.array([score_text(t.as_py(), known, table, model) for t in array], pa.float64())

    return F.arrow_udf(run, "double")(text)
