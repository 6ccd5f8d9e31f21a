"""Language identification by a convolutional network over bytes, in numpy.

Filters of two, three and four bytes slide over windows of fixed length; the
largest response of each filter in a window goes to a softmax layer. A text's
language is the one that all its windows together make likeliest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12


def windows(text: str | None) -> np.ndarray:
    """All bytes of a text in rows of ``WINDOW``; the last row is filled with zeros."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    out = np.zeros(max(1, -(-len(data) // WINDOW)) * WINDOW, np.uint8)
    out[: len(data)] = data
    return out.reshape(-1, WINDOW)


@dataclass
class LanguageModel:
    """Filters (one array of width x 256 x FILTERS per width) and softmax layer for ``languages``."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of every filter in each row, and where it was."""
        best, where = [], []
        for filters in self.filters:
            n = rows.shape[1] - len(filters) + 1
            total = filters[0][rows[:, :n]]
            for k in range(1, len(filters)):
                total += filters[k][rows[:, k : k + n]]
            at = total.argmax(axis=1)
            where.append(at)
            best.append(np.take_along_axis(total, at[:, None], axis=1)[:, 0])
        return np.maximum(np.concatenate(best, axis=1), 0), where

    def fast_responses(self, rows: np.ndarray) -> np.ndarray:
        """As ``responses`` without places; tables for pairs of bytes save half of the lookups."""
        if not hasattr(self, "_pairs"):
            self._pairs = [
                [(f[k][:, None] + f[k + 1][None]).reshape(65536, -1) if k + 1 < len(f) else f[k] for k in range(0, len(f), 2)] for f in self.filters
            ]
        pairs = rows[:, :-1].astype(np.int32) * 256 + rows[:, 1:]
        best = []
        for filters, tables in zip(self.filters, self._pairs, strict=True):
            n = rows.shape[1] - len(filters) + 1
            total = tables[0].take(pairs[:, :n], axis=0)
            for k, table in enumerate(tables[1:], 1):
                source = pairs if len(table) > 256 else rows
                total += table.take(source[:, 2 * k : 2 * k + n], axis=0)
            best.append(total.max(axis=1))
        return np.maximum(np.concatenate(best, axis=1), 0)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_pairs"}

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its probability for every text, from all its windows."""
        parts = [windows(t) for t in texts]
        sizes = np.array([len(p) for p in parts])
        rows = np.concatenate(parts)
        scores = np.concatenate([_log_softmax(self.logits(self.fast_responses(rows[i : i + 1024]))) for i in range(0, len(rows), 1024)])
        sums = np.add.reduceat(scores, np.cumsum(sizes) - sizes, axis=0)
        # windows of one text depend on each other: their evidence counts by its root
        chance = np.exp(_log_softmax(sums / np.sqrt(sizes)[:, None]))
        best = chance.argmax(axis=1)
        return [self.languages[i] for i in best], chance[np.arange(len(best)), best].astype(float)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def train_language_model(labelled: list[tuple[str, str]], epochs: int = 6, per_text: int = 8, seed: int = 5) -> LanguageModel:
    """Fit the network on texts with known language, ``per_text`` windows of each, by Adam.

    Without such texts the model knows no language.
    """
    languages = sorted({y for _, y in labelled})
    if not languages:
        return LanguageModel([], [], np.zeros((0, 0), np.float32), np.zeros(0, np.float32))
    rng = np.random.default_rng(seed)
    rows, target = [], []
    for text, language in labelled:
        own = windows(text.lower())
        own = own[rng.permutation(len(own))[:per_text]]
        rows.append(own)
        target += [languages.index(language)] * len(own)
    rows, target = np.concatenate(rows), np.array(target)
    model = LanguageModel(
        languages,
        [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    values = [*model.filters, model.weights, model.bias]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    balance = len(target) / len(languages) / np.maximum(np.bincount(target, minlength=len(languages)), 1)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 256):
            x, y = rows[order[at : at + 256]], target[order[at : at + 256]]
            features, where = model.responses(x)
            slope = np.exp(_log_softmax(model.logits(features)))
            slope[np.arange(len(y)), y] -= 1
            slope *= (balance[y] / len(y))[:, None].astype(np.float32)
            back = (slope @ model.weights.T) * (features > 0)
            gradients = []
            for i, filters in enumerate(model.filters):
                own, change = back[:, i * FILTERS : (i + 1) * FILTERS], np.zeros_like(filters)
                for k in range(len(filters)):
                    np.add.at(change[k], (np.take_along_axis(x, where[i] + k, axis=1), np.arange(FILTERS)), own)
                gradients.append(change)
            gradients += [features.T @ slope, slope.sum(axis=0)]
            step += 1
            for value, gradient, a, b in zip(values, gradients, first, second, strict=True):
                a += 0.1 * (gradient - a)
                b += 0.001 * (gradient**2 - b)
                value -= 0.01 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return model


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """Add the predicted language and its probability to every document.

    A text that is null or has no letter gets ``und`` with score 0, and so does
    every text if the model knows no language. All windows of a text count.
    """
    if {lang_col, score_col, "_guess"} & set(docs.columns):
        raise ValueError(f"choose other names than {lang_col}, {score_col}: the input has them")

    if not model.languages:
        return docs.select("*", F.lit("und").alias(lang_col), F.lit(0.0).alias(score_col))

    @F.pandas_udf("language string, score double")
    def guess(texts):
        import pandas as pd

        found = [model.predict(texts.iloc[i : i + 256].tolist()) for i in range(0, len(texts), 256)]
        return pd.DataFrame({"language": [x for part, _ in found for x in part], "score": [float(s) for _, part in found for s in part]})

    worded = F.coalesce(F.col(text_col), F.lit("")).rlike(r"\p{L}")
    out = docs.withColumn("_guess", guess(F.lower(F.coalesce(F.col(text_col), F.lit("")))))
    return out.select(
        *[docs[c] for c in docs.columns],
        F.when(worded, F.col("_guess.language")).otherwise("und").alias(lang_col),
        F.when(worded, F.col("_guess.score")).otherwise(0.0).alias(score_col),
    )
