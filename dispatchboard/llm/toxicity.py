"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

No clean example is needed: a linear model over the presence of words is
fitted with the non-negative positive-unlabelled risk (``pu``).

Texts of any length are scored whole. A missing or empty text has no words and
gets the score of a document without any telling word. Repeated rows get equal
scores. With no toxic example to learn from, every document scores low.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchboard.llm import pu
from dispatchboard.llm.samples import encoded_sample

_WORD_BYTES = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(128)) + bytes(range(128, 256))


def word_hashes(text: str) -> np.ndarray:
    """Sorted hashes of the distinct lower-case words of a text."""
    return np.array(sorted(set(map(crc32, text.lower().encode("utf-8", "replace").translate(_WORD_BYTES).split()))), np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each telling word, by its hash."""

    weights: dict[int, float]
    bias: float
    prior: float

    def score(self, text: Column | str) -> Column:
        """Probability that a text is toxic."""
        weights, bias, words = self.weights, self.bias, frozenset(self.weights)

        def margin(text: str | None) -> float:
            found = words.intersection(map(crc32, (text or "").lower().encode("utf-8", "replace").translate(_WORD_BYTES).split()))
            return bias + sum(weights[word] for word in sorted(found))

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(pu.sigmoid(np.array([margin(text) for text in texts], float)))

        return scored(text)


def _without_near_copies(samples: list[np.ndarray]) -> list[np.ndarray]:
    """One of the samples that share their four smallest word hashes."""
    return list({tuple(sample[:4].tolist()): sample for sample in samples}.values())


def telling_words(positive: list[np.ndarray], unlabelled: list[np.ndarray], most: int, least_z: float = 6.0) -> list[int]:
    """Words clearly commoner in positive than in unlabelled documents."""
    in_pos, in_unl = (Counter(word for sample in kind for word in sample.tolist()) for kind in (positive, unlabelled))
    n_pos, n_unl = len(positive), max(len(unlabelled), 1)
    gain = {}
    for word, count in in_pos.items():
        share, usual = count / n_pos, in_unl[word] / n_unl
        z = (share - usual) / np.sqrt((usual + 1 / n_unl) / n_pos)
        if count >= max(3, 0.02 * n_pos) and share > 2 * usual and z > least_z:
            gain[word] = z
    return sorted(gain, key=lambda word: (-gain[word], word))[:most]


def fit_toxicity(docs: DataFrame, toxic_ids: DataFrame, unlabelled_ids: DataFrame, prior: float | None = None, positives: int = 4000, unlabelled: int = 12000, words: int = 256) -> ToxicityModel:
    """Learn from at most ``positives`` toxic and ``unlabelled`` other documents.

    ``prior`` is the share of toxic documents among the unlabelled ones; it is
    estimated from the two samples if not given.
    """
    pos = _without_near_copies(encoded_sample(docs, toxic_ids, word_hashes, positives))
    unl = _without_near_copies(encoded_sample(docs, unlabelled_ids, word_hashes, unlabelled))
    chosen = np.array(telling_words(pos, unl, words), np.uint32)

    def presence(samples: list[np.ndarray]) -> np.ndarray:
        return np.array([np.isin(chosen, sample) for sample in samples], float).reshape(len(samples), len(chosen))

    pos_rows, unl_rows = presence(pos), presence(unl)
    prior = prior or pu.estimate_prior(pos_rows, unl_rows)
    if not len(chosen):
        return ToxicityModel({}, float(np.log(min(prior, 0.4) / (1 - min(prior, 0.4)))), prior)
    model = pu.fit(pos_rows, unl_rows, prior)
    slopes = model.weights / model.scale
    return ToxicityModel(dict(zip(chosen.tolist(), slopes.tolist(), strict=True)), float(model.bias - model.mean @ slopes), prior)
