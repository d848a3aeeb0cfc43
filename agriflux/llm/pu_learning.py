"""Classifiers learned from trusted positive examples and unlabelled text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Presence:
    """A matrix of zeros and ones that holds only the places of its ones."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, present: Sequence[Sequence[int]], width: int, ones: bool = False) -> Presence:
        """One row for each list of columns; ``ones`` adds a last column full of ones."""
        rows = np.repeat(np.arange(len(present)), [len(columns) for columns in present])
        columns = np.concatenate([np.zeros(0, np.int64), *present]).astype(np.int64)
        if ones:
            rows = np.append(rows, np.arange(len(present)))
            columns = np.append(columns, np.full(len(present), width))
        return cls(rows, columns, (len(present), width + ones))

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, vector[self.columns], self.shape[0])

    @property
    def T(self) -> Presence:
        return Presence(self.columns, self.rows, self.shape[::-1])


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray | Presence) -> np.ndarray:
        """Probability of the positive class for each row."""
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30)))


def fit_nonnegative(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> LinearModel:
    """``fit_rows`` for features in two dense tables."""
    rows = np.vstack([positive, unlabelled]).astype(np.float64)
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    return fit_rows(rows, np.arange(len(rows)) < len(positive), prior)


def fit_rows(rows: np.ndarray | Presence, known: np.ndarray, prior: float, steps: int = 1500,
             rate: float = 0.05, decay: float = 1e-4) -> LinearModel:
    """Minimise the non-negative unbiased risk of a linear model under logistic loss.

    ``known`` marks the positive rows; the last column holds ones. With class prior ``p`` the risk
    is ``p E+[loss(+)] + max(0, Eu[loss(-)] - p E+[loss(-)])``: the bracket estimates the negatives'
    share of the loss on unlabelled rows. When it falls below zero the model has begun to fit noise,
    and the step goes the other way. Adam on whole batches.
    """
    each = np.where(known, prior / max(known.sum(), 1), 1 / max((~known).sum(), 1))
    weights = np.zeros(rows.shape[1])
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    penalty = np.append(np.full(len(weights) - 1, decay), 0.0)
    for step in range(1, steps + 1):
        margin = np.clip(rows @ weights, -30, 30)
        odds = 1 / (1 + np.exp(-margin))
        as_negative = np.where(known, -each, each)
        if as_negative @ np.logaddexp(0, margin) >= 0:
            slope = as_negative * odds + np.where(known, each * (odds - 1), 0)
        else:
            slope = -as_negative * odds
        gradient = rows.T @ slope + penalty * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        weights -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return LinearModel(weights[:-1], float(weights[-1]))


def hashed_sample(df: DataFrame, key: str, rows: int, seed: int = 5) -> DataFrame:
    """About ``rows`` rows, chosen by a hash of their key so that any rerun takes the same ones."""
    return df.filter(F.xxhash64(F.lit(seed), key) < F.lit(sample_threshold(rows, df.count())))


def sample_threshold(rows: int, of: int) -> int:
    """The value below which ``rows`` in ``of`` hashes of 64 bits fall."""
    return -2 ** 63 + min(rows * 2 ** 64 // max(of, 1), 2 ** 64 - 1)


def training_sample(df: DataFrame, labels: DataFrame, label: str, trusted: Column, rows: int,
                    key: str = "doc_id", text: str = "text") -> tuple[DataFrame, float]:
    """Texts to learn from, as ``(positive, text)``, and the class prior.

    Positives are rows labelled 1, unlabelled ones any documents; both are bounded samples of about
    ``rows`` rows, and both come from keys for which ``trusted`` holds. The prior is estimated as the
    share of 1 among trusted labels, kept off 0 and 1.
    """
    known = labels.filter(trusted & F.col(label).isNotNull()).select(key, F.col(label).alias("_label"))
    ones, all_ = known.agg(F.coalesce(F.sum("_label"), F.lit(0)), F.count("*")).first()
    prior = min(max((ones + 0.5) / (all_ + 1), 0.01), 0.99)
    texts = df.filter(trusted).select(key, text)
    chosen = hashed_sample(known.filter("_label = 1").select(key), key, rows)
    positive = texts.join(F.broadcast(chosen), key, "left_semi")  # keys of about ``rows`` rows at most
    either = (positive.select(F.lit(True).alias("positive"), text)
              .union(hashed_sample(texts, key, rows).select(F.lit(False), text)))
    return either, prior
