"""Quality scores learned from trusted documents and unlabelled web text.

A profile of each whole text (shares of symbols, capitals and digits, repeated
words and sentences, lengths) feeds a linear model fitted with the non-negative
positive-unlabelled risk (``pu``) at an estimated class prior.

A missing or empty text has the profile of no characters at all and is scored
like any other; repeated rows get equal scores.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchboard.llm import pu
from dispatchboard.llm.samples import encoded_sample

_SYMBOLS = [c for c in range(33, 127) if not chr(c).isalnum()]
_SENTENCE_END = re.compile(r"[.\n]")


def text_profile(text: str) -> np.ndarray:
    """Logarithms of the rates at which a text shows signs of poor quality."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(data, minlength=256)
    words = text.split()
    sentences = [s for s in _SENTENCE_END.split(text) if len(s) > 20]
    per_byte, per_word = 1000 / (len(data) + 1), 1000 / (len(words) + 1)
    rates = [
        counts[65:91].sum() * per_byte,
        counts[48:58].sum() * per_byte,
        sum(map(eq, words, words[1:])) * per_word,
        (len(sentences) - len(set(sentences))) * 100 / (len(sentences) + 1),
        len(data) * per_word / 100,
        len(words) / 10,
    ]
    return np.log1p(np.concatenate([counts[_SYMBOLS] * per_byte, rates]))


@dataclass(frozen=True)
class QualityModel:
    scorer: pu.LinearScorer
    prior: float

    def score(self, text: Column | str) -> Column:
        """Probability that a text is of good quality."""
        scorer = self.scorer

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            if texts.empty:
                return pd.Series([], dtype=float)
            return pd.Series(scorer.score(np.stack([text_profile(text or "") for text in texts])))

        return scored(text)


def fit_quality(docs: DataFrame, trusted_ids: DataFrame, web_ids: DataFrame, prior: float | None = None, positives: int = 6000, unlabelled: int = 12000) -> QualityModel:
    """Learn from at most ``positives`` trusted and ``unlabelled`` web documents."""
    width = len(text_profile(""))
    pos, unl = (np.array(encoded_sample(docs, ids, text_profile, size)).reshape(-1, width) for ids, size in ((trusted_ids, positives), (web_ids, unlabelled)))
    prior = prior or pu.estimate_prior(pos, unl)
    return QualityModel(pu.fit(pos, unl, prior), prior)
