"""Language identification from character n-grams.

The model is a sparse multinomial logistic regression on TF-IDF weights of
hashed n-grams of one to four characters. It is trained with the
follow-the-regularised-leader rule, whose L1 part keeps most weights at zero
and whose L2 part keeps the others small, and its probabilities are then
calibrated with one temperature on rows that the training left out.

Document frequencies are counted over every labelled text. The weights are
fitted on a bounded sample of ``PER_LANGUAGE`` texts for each language. Texts
are read whole, in blocks, so a very long one needs no more memory than a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.corpus import bodies, hashed_sample

PER_LANGUAGE = 400
UNKNOWN = "und"
BITS = 15
ORDERS = 4
BLOCK = 1 << 18
SCALE = 30.0

_LETTER = np.array([chr(c).isalpha() for c in range(1 << 16)])


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all n-grams of a text, block by block; whatever is no letter counts as a space."""
    for start in range(0, len(text), BLOCK):
        part = text[max(0, start - ORDERS + 1):start + BLOCK].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(_LETTER[np.minimum(codes, (1 << 16) - 1)] | (codes >= 1 << 16), codes, np.uint32(32))
        grams = [codes]
        for order in range(1, ORDERS):
            grams.append(grams[-1][:-1] * np.uint32(0x01000193) + codes[order:])
        yield (np.concatenate(grams) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)).astype(np.int64)


@dataclass
class LanguageModel:
    """Weights by bucket and language; without languages every text is unknown."""

    languages: list[str] = field(default_factory=list)
    idf: np.ndarray | None = None
    weights: np.ndarray | None = None
    bias: np.ndarray | None = None
    temperature: float = 1.0

    def scorer(self):
        """A function from a text to a language and its probability."""
        table = np.c_[self.weights * self.idf[:, None], self.idf].astype(np.float32)

        def score(text: str) -> tuple[str, float]:
            total = np.zeros(table.shape[1])
            for grams in ngrams(text):
                total += np.bincount(grams, minlength=len(table)).astype(np.float32) @ table
            total, mass = total[:-1], total[-1]
            p = softmax((SCALE * total / max(mass, 1e-9) + self.bias) / self.temperature)
            best = int(p.argmax())
            return self.languages[best], float(p[best])

        return score


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found, rows = np.zeros(1 << BITS, np.int64), 0
    for df in batches:
        for text in df["text"]:
            seen = np.zeros(1 << BITS, bool)
            for grams in ngrams(text):
                seen[grams] = True
            found += seen
            rows += 1
    buckets = np.flatnonzero(found)
    yield pd.DataFrame({"bucket": np.r_[buckets, -1].astype(np.int32), "found": np.r_[found[buckets], rows]})


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for df in batches:
        counts = [sum(np.bincount(g, minlength=1 << BITS) for g in ngrams(t)) for t in df["text"]]
        buckets = [np.flatnonzero(c) for c in counts]
        yield pd.DataFrame({"lang": df["lang"], "buckets": [b.astype(np.int32) for b in buckets],
                            "counts": [c[b].astype(np.float32) for c, b in zip(counts, buckets)]})


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE, passes: int = 3, alpha: float = 0.5,
        beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> LanguageModel:
    """A model from rows (doc_id, text, lang). Rows with null or empty text or language are left out."""
    labelled = labelled.where("text <> '' and lang is not null").select("doc_id", "text", "lang")
    found = (labelled.select("text").mapInPandas(_document_frequencies, "bucket int, found long")
             .groupBy("bucket").agg(F.sum("found").alias("found")).toPandas().set_index("bucket")["found"])
    rows = hashed_sample(labelled, per_language, "doc_id", "lang").select("text", "lang")
    sample = rows.mapInPandas(_counted, "lang string, buckets array<int>, counts array<float>").toPandas()
    if not len(sample):
        return LanguageModel()
    idf = np.log((1 + found[-1]) / (1 + found.drop(-1).reindex(range(1 << BITS), fill_value=0).to_numpy())) + 0.1
    languages = sorted(sample["lang"].unique())
    label = np.searchsorted(languages, sample["lang"])
    x = []
    for buckets, counts in zip(sample.pop("buckets"), sample.pop("counts")):
        v = counts * idf[buckets]
        x.append((buckets, (SCALE * v / v.sum()).astype(np.float32)))
    order = np.random.default_rng(7).permutation(len(x))
    held, learn = order[::5] if len(x) >= 20 else order, order if len(x) < 20 else np.delete(order, slice(None, None, 5))

    k = len(languages)
    z, n = np.zeros((1 + (1 << BITS), k)), np.zeros((1 + (1 << BITS), k))

    def weights(rows):
        step = (beta + np.sqrt(n[rows])) / alpha + l2
        return np.where(np.abs(z[rows]) <= l1, 0.0, (np.sign(z[rows]) * l1 - z[rows]) / step)

    for _ in range(passes):
        for i in learn:
            rows, values = np.append(x[i][0], 1 << BITS), np.append(x[i][1], 1.0)
            w = weights(rows)
            error = softmax(values @ w)
            error[label[i]] -= 1
            g = np.outer(values, error)
            z[rows] += g - (np.sqrt(n[rows] + g * g) - np.sqrt(n[rows])) / alpha * w
            n[rows] += g * g
    w = weights(slice(None))
    logits = np.array([v @ w[b] + w[-1] for b, v in (x[i] for i in held)])
    right = label[held]
    losses = {t: -np.log(softmax(logits / t)[np.arange(len(right)), right] + 1e-12).mean() for t in np.geomspace(0.5, 8, 41)}
    return LanguageModel([str(x) for x in languages], idf, w[:-1], w[-1], float(min(losses, key=losses.get)))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred and score.

    ``lang_pred`` is ``und``, with score 0, for a text that is null or has no
    letter, and for every text if the model has seen no language. Repeated rows
    stay repeated; an empty table gives an empty one.
    """
    texts = bodies(docs)
    if not model.languages:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = model.scorer()
        for df in batches:
            found = [score(t) if letters else (UNKNOWN, 0.0) for t, letters in zip(df["text"], df["letters"])]
            yield pd.DataFrame({"doc_id": df["doc_id"], "lang_pred": [x for x, _ in found], "score": [p for _, p in found]})

    kind = texts.schema["doc_id"].dataType.simpleString()
    return (texts.withColumn("letters", F.col("text").rlike(r"\p{L}"))
            .mapInPandas(run, f"doc_id {kind}, lang_pred string, score double"))
