"""A quality score for whole texts, learned from trusted good ones and unlabelled web text."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agriflux.llm.pu_learning import LinearModel, fit_nonnegative, training_sample

_UPPER = re.compile(r"[^\W\d_a-z]")
_MARKED = re.compile(r"\w[^\w\s]{2,}(?=\s|$)")
_LONE = re.compile(r"(?<!\S)[^\w\s]+(?!\S)")
_DIGIT = re.compile(r"\d")


def measures(text: str) -> list[float]:
    """What a text looks like, in numbers that do not depend on its language."""
    words = text.split()
    count, size = max(len(words), 1), max(len(text), 1)
    distinct = len(set(words))
    upper = sum(1 for char in _UPPER.findall(text) if char.isupper())
    lines = text.split("\n")
    return [np.log1p(len(words)),
            size / count,
            upper / size,
            len(_MARKED.findall(text)) / count,
            len(_LONE.findall(text)) / count,
            len(_DIGIT.findall(text)) / size,
            sum(map(str.__eq__, words, words[1:])) / count,
            np.log1p(distinct) / np.log1p(count),
            len(set(lines)) / len(lines),
            np.log1p(size / len(lines))]


@dataclass(frozen=True)
class QualityModel:
    """A linear model over each measure's place in, and overshoot beyond, its usual range."""

    low: np.ndarray
    high: np.ndarray
    linear: LinearModel

    def score(self, rows: np.ndarray) -> np.ndarray:
        return self.linear.score(spread(rows, self.low, self.high))


def spread(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    place = (rows - low) / (high - low)
    return np.hstack([np.clip(place, 0, 1), np.clip(-place, 0, 3), np.clip(place - 1, 0, 3)])


def measured(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([measures(t or "") for t in texts], dtype=object)

    return measure(text)


def train(df: DataFrame, labels: DataFrame, trusted: Column, rows: int = 20_000, label: str = "quality") -> QualityModel:
    """Learn from bounded samples of about ``rows`` good and ``rows`` unlabelled texts.

    See ``pu_learning`` for the samples, the prior and the risk. Without any trusted positive, or without
    documents, every text scores near the prior.
    """
    sample, prior = training_sample(df, labels, label, trusted, rows)
    taken = sample.select("positive", measured(F.col("text")).alias("measures")).toPandas()
    if taken.empty:
        width = len(measures(""))
        return QualityModel(np.zeros(width), np.ones(width),
                            LinearModel(np.zeros(3 * width), float(np.log(prior / (1 - prior)))))
    table = np.array(taken["measures"].tolist(), float)
    good = taken["positive"].to_numpy(bool)
    usual = table[good] if good.any() else table
    low, high = np.quantile(usual, [0.02, 0.98], axis=0)
    high = np.maximum(high, low + 0.02)
    rows_ = spread(table, low, high)
    return QualityModel(low, high, fit_nonnegative(rows_[good], rows_[~good], prior))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability, 0 to 1, that a whole text is of good quality; a null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([measures(t or "") for t in texts]).reshape(len(texts), -1)))

    return score(text)
