"""Text quality by a factorisation machine.

A document is described by its hashed words, by statistics of its structure
(capitals, symbols, repetition, word and line lengths) and by its recorded
length. The machine scores single features and, through low-rank factors, all
pairs of them. The pair part takes linear time: it is half the difference
between the square of a sum and the sum of squares.

The model is fitted on a bounded sample of ``SAMPLE`` labelled documents; every
document is scored, from its whole text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.corpus import hashed_sample, word_blocks

SAMPLE = 8000
BITS = 16
RANK = 6
LEVELS = 12
N_STATISTICS = 10
WORD_SHARE = 0.5

# Kinds of bytes: 0 other symbols, 1 small letters and parts of non-ASCII letters, 2 capitals, 3 digits, 4 white space,
# 5 full stops, commas and the like.
_KIND = np.array([1 if c >= 128 or chr(c).islower() else 2 if chr(c).isupper() else 3 if chr(c).isdigit()
                  else 4 if chr(c).isspace() else 5 if chr(c) in ".,;:'\"()-?" else 0 for c in range(256)], np.uint8)


def features(text: str, n_chars: float) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one document; an empty text has statistics only."""
    data = text.encode("utf-8", "surrogatepass")
    kinds = np.zeros(6)
    for at in range(0, len(data), 1 << 20):
        kinds += np.bincount(_KIND[np.frombuffer(data[at:at + (1 << 20)], np.uint8)], minlength=6)
    words, buckets, most = 0, {}, 0
    for block in word_blocks(data.lower()):
        counts = Counter(block)
        most += max(counts.values(), default=0)
        words += len(block)
        for w, n in counts.items():
            at = zlib.crc32(w) & ((1 << BITS) - 1)
            buckets[at] = buckets.get(at, 0) + n
    total, lines = max(len(data), 1), data.count(b"\n") + 1
    shares = [kinds[0] / total * 4, kinds[2] / total * 2, kinds[3] / total * 4, kinds[5] / total * 4,
              len(buckets) / max(words, 1), most / max(words, 1) * 2, len(data) / max(words, 1) / 20,
              np.log1p(words) / 12, np.log1p(words / lines) / 8, np.log1p(max(n_chars, 0)) / 16]
    levels = [(1 << BITS) + k * LEVELS + min(int(s * LEVELS), LEVELS - 1) for k, s in enumerate(shares)]
    at = np.fromiter(buckets, np.int32, len(buckets))
    value = np.log1p(np.fromiter(buckets.values(), np.float64, len(buckets)))
    value *= WORD_SHARE / max(np.sqrt((value ** 2).sum()), 1e-9)
    return np.r_[at, levels].astype(np.int32), np.r_[value, np.ones(len(levels))]


@dataclass
class QualityModel:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, at: np.ndarray, value: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of documents whose features lie end to end, each from its ``start``, and their factor sums."""
        parts = self.factors[at] * value[:, None]
        sums = np.add.reduceat(parts, start)
        pairs = 0.5 * (sums ** 2 - np.add.reduceat(parts ** 2, start)).sum(axis=1)
        return self.bias + np.add.reduceat(self.weights[at] * value, start) + pairs, sums


def _flat(rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = [len(a) for a, _ in rows]
    return np.concatenate([a for a, _ in rows]), np.concatenate([v for _, v in rows]), np.r_[0, np.cumsum(sizes)[:-1]]


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for df in batches:
        rows = [features(t, n) for t, n in zip(df["text"], df["n_chars"])]
        yield pd.DataFrame({"label": df["label"], "at": [a for a, _ in rows], "value": [v for _, v in rows]})


def _inputs(docs: DataFrame) -> tuple[Column, Column]:
    """Whole texts and recorded lengths; the text's own length stands in for a missing one."""
    recorded = [F.col("n_chars").cast("double")] if "n_chars" in docs.columns else []
    return F.coalesce("text", F.lit("")), F.coalesce(*recorded, F.length("text").cast("double"), F.lit(0.0))


def fit(labelled: DataFrame, sample: int = SAMPLE, passes: int = 8, rate: float = 0.08, decay: float = 1e-5) -> QualityModel:
    """A model from rows (doc_id, text, label) with labels 0 and 1, and n_chars if recorded.

    Rows without a label are left out. Without any rows, every score is a half.
    """
    rows = hashed_sample(labelled.where("label is not null"), sample, "doc_id")
    text, length = _inputs(rows)
    seen = (rows.select(F.col("label").cast("double").alias("label"), text.alias("text"), length.alias("n_chars"))
            .mapInPandas(_described, "label double, at array<int>, value array<double>").toPandas())
    size, rng = (1 << BITS) + LEVELS * N_STATISTICS, np.random.default_rng(11)
    model = QualityModel(0.0, np.zeros(size), rng.normal(0, 0.05, (size, RANK)))
    if not len(seen):
        return QualityModel(0.0, model.weights, 0 * model.factors)
    label, rows = seen["label"].to_numpy(), list(zip(seen["at"], seen["value"]))
    share = (label.sum() + 1) / (len(label) + 2)
    model.bias = float(np.log(share / (1 - share)))
    past_w, past_v = np.full(size, 1e-2), np.full((size, RANK), 1e-2)
    for _ in range(passes):
        order = rng.permutation(len(rows))
        for k in range(0, len(order), 64):
            batch = order[k:k + 64]
            at, value, start = _flat([rows[i] for i in batch])
            logits, sums = model.scores(at, value, start)
            error = 1 / (1 + np.exp(-logits)) - label[batch]
            of = np.repeat(np.arange(len(batch)), np.diff(np.r_[start, len(at)]))
            used, place = np.unique(at, return_inverse=True)
            slope = (error[of] * value)[:, None] * (sums[of] - model.factors[at] * value[:, None])
            grad_w = np.bincount(place, error[of] * value) + decay * model.weights[used]
            grad_v = np.stack([np.bincount(place, slope[:, f]) for f in range(RANK)], axis=1) + decay * model.factors[used]
            past_w[used] += grad_w ** 2
            past_v[used] += grad_v ** 2
            model.weights[used] -= rate * grad_w / np.sqrt(past_w[used])
            model.factors[used] -= rate * grad_v / np.sqrt(past_v[used])
    return model


def quality_of(docs: DataFrame, model: QualityModel) -> Column:
    """The score of each row of ``docs`` as a column."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series, lengths: pd.Series) -> pd.Series:
        logits = [model.scores(*_flat([features(t, n) for t, n in zip(texts[k:k + 512], lengths[k:k + 512])]))[0]
                  for k in range(0, len(texts), 512)]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate(logits or [np.zeros(0)]), -30, 30))))

    return scored(*_inputs(docs))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, score and predicted.

    ``score`` is the probability of label 1 and ``predicted`` is 1 from
    ``threshold`` on. Null and empty texts are scored by their statistics;
    repeated rows stay repeated; an empty table gives an empty one.
    """
    return (docs.select("doc_id", quality_of(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
