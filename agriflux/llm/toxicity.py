"""A toxicity score for whole texts, learned from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agriflux.llm.pu_learning import LinearModel, Presence, fit_rows, training_sample
from agriflux.session import materialize

_WORD = re.compile(r"[^\W\d_]+")
SHORTEST, LONGEST = 3, 8


def marks(text: str) -> set[str]:
    """The distinct words of a text, and as ``stem-`` each beginning that several of them share.

    Shared beginnings of ``SHORTEST`` to ``LONGEST`` letters gather the inflected and compound forms
    of a word, each of which may be rare.
    """
    words = sorted(set(_WORD.findall(text.lower())))
    found = set(words)
    for one, two in pairwise(words):
        for length in range(SHORTEST, LONGEST + 1):
            if one[:length] != two[:length]:
                break
            found.add(one[:length] + "-")
    return found


@dataclass(frozen=True)
class ToxicityModel:
    places: dict[str, int]
    linear: LinearModel

    def present(self, text: str) -> list[int]:
        """Which telling marks occur in a text; length and repetition do not matter."""
        return [self.places[mark] for mark in marks(text) & self.places.keys()]

    def score(self, texts: list[str]) -> np.ndarray:
        return self.linear.score(Presence.of([self.present(text) for text in texts], len(self.places)))


def telling_marks(sample: DataFrame) -> list[str]:
    """Marks that are surely commoner among positives than elsewhere, however rare they are.

    A mark must occur in three positives at least and twice as often as its share of the other
    texts lets expect. The log likelihood of such a surplus by chance must lie below one in the
    number of marks compared, so that about one mark at most is chosen by chance.
    """
    @F.pandas_udf("array<string>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([list(marks(t or "")) for t in texts], dtype=object)

    sizes = {r["positive"]: r["count"] for r in sample.groupBy("positive").count().collect()}
    positives, others = sizes.get(True, 0), sizes.get(False, 0)
    counts = materialize(sample.select("positive", F.explode(found("text")).alias("mark")).groupBy("mark")
                         .agg(F.count_if("positive").alias("inside"), F.count_if(~F.col("positive")).alias("outside"))
                         .filter("inside >= 3"))
    inside, expected = F.col("inside"), (F.col("outside") + 1) / (others + 1) * positives
    surplus = inside * F.log(inside / expected) - (inside - expected)
    chosen = counts.filter((inside > 2 * expected) & (surplus > float(np.log(max(counts.count(), 1)))))
    return sorted(r["mark"] for r in chosen.select("mark").collect())


def train(df: DataFrame, labels: DataFrame, trusted: Column, rows: int = 20_000, label: str = "toxic") -> ToxicityModel:
    """Learn from bounded samples of about ``rows`` toxic and ``rows`` unlabelled texts.

    The model weighs the presence of all telling marks; ``pu_learning`` describes the samples, the
    prior and the risk. Without toxic examples every text scores near the prior.
    """
    sample, prior = training_sample(df, labels, label, trusted, rows)
    sample = materialize(sample)
    places = {mark: at for at, mark in enumerate(telling_marks(sample))}
    blank = ToxicityModel(places, LinearModel(np.zeros(len(places)), float(np.log(prior / (1 - prior)))))
    if not places:
        return blank

    @F.pandas_udf("array<int>")
    def present(texts: pd.Series) -> pd.Series:
        return pd.Series([blank.present(t or "") for t in texts], dtype=object)

    taken = sample.select("positive", present("text").alias("marks")).toPandas()
    return ToxicityModel(places, fit_rows(Presence.of(taken["marks"], len(places), ones=True),
                                          taken["positive"].to_numpy(bool), prior))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability, 0 to 1, that a whole text is toxic; a null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score([t or "" for t in texts]))

    return score(text)
