"""Document quality learned from preference pairs.

A Bradley-Terry model: the chance that one document is better than another is the
logistic function of the difference of their scores, and a score is linear in the
text's features. Pairs are drawn between labelled good and bad documents; the
logistic loss on their feature differences gives the weights. The cut-off is a
quantile of the scores of the labelled documents, set by their share of bad ones.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

#: Score at which a document counts as good.
CUT = 0.3
FEATURES = (
    "log words", "distinct words", "most frequent word", "repeats of the word before", "mean word length", "long words",
    "symbols", "sentence ends", "exclamation marks", "capitals", "capital words", "digits", "distinct lines", "words a line", "words without letters",
)
_NOT = {name: re.compile(pattern) for name, pattern in {"symbols": r"[^#*$%&|<>\\^~{}]+", "ends": r"[^.?]+", "shouts": r"[^!]+", "digits": r"[^0-9]+"}.items()}


def features(text: str) -> list[float]:
    """Figures of a whole text, all but the first between 0 and about 1."""
    words = text.split()
    n, size = max(1, len(words)), max(1, len(text))
    counts: dict[str, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    again = sum(map(str.__eq__, words, words[1:]))
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    left = {name: len(pattern.sub("", text)) for name, pattern in _NOT.items()}
    lower = text.lower()
    capitals = sum(map(str.__ne__, lower, text)) if len(lower) == len(text) else sum(map(str.isupper, text))
    upper_words = sum(c for w, c in counts.items() if w.isupper() and len(w) > 1)
    plain = sum(c for w, c in counts.items() if not any(map(str.isalpha, w[:1] + w[-1:])) and not any(map(str.isalpha, w)))
    long_words = sum(c for w, c in counts.items() if len(w) > 14)
    return [
        np.log1p(len(words)), len(counts) / n**0.8 if words else 0.0, max(counts.values(), default=0) / n, again / n, size / n / 10, long_words / n,
        min(1.0, left["symbols"] / n), min(1.0, left["ends"] / n), min(1.0, left["shouts"] / n), capitals / size, upper_words / n, left["digits"] / size,
        len(set(lines)) / max(1, len(lines)), np.log1p(n / max(1, len(lines))) / 5, plain / n,
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def text_features(texts: pd.Series) -> pd.Series:
    return pd.Series([[float(x) for x in features(text or "")] for text in texts.tolist()])


class RankingModel(NamedTuple):
    """Scores are ``weights`` times the features scaled by ``centre`` and ``spread``."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def raw(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.centre) / self.spread, -8, 8)
        return np.hstack([scaled, scaled**2]) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1, rising with the raw score, and ``CUT`` at the threshold."""
        at = np.clip(self.raw(rows) - self.threshold, -30, 30)
        return 1 / (1 + np.exp(-at) * (1 - CUT) / CUT)


def fit_ranking(rows: np.ndarray, good: np.ndarray, pairs: int = 60_000, penalty: float = 1e-3, steps: int = 25, seed: int = 5) -> RankingModel:
    """Learn weights from random pairs of a good and a bad row, by Newton steps on the logistic loss.

    With labels of one kind only there are no pairs: every score is then the same,
    above the cut if the label is good."""
    centre, spread = (rows.mean(axis=0), rows.std(axis=0) + 1e-3) if len(rows) else (np.zeros(len(FEATURES)), np.ones(len(FEATURES)))
    model = RankingModel(centre, spread, np.zeros(2 * len(FEATURES)), -1.0 if good.all() else 1.0)
    if good.all() or not good.any():
        return model
    scaled = np.clip((rows - centre) / spread, -8, 8)
    scaled = np.hstack([scaled, scaled**2])
    draw = np.random.default_rng(seed)
    difference = scaled[draw.choice(np.flatnonzero(good), pairs)] - scaled[draw.choice(np.flatnonzero(~good), pairs)]
    weights = np.zeros(scaled.shape[1])
    for _ in range(steps):
        miss = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        gradient = penalty * weights - difference.T @ miss / pairs
        curve = (difference * (miss * (1 - miss))[:, None]).T @ difference / pairs + penalty * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, gradient)
        if np.abs(gradient).max() < 1e-6:
            break
    raw = scaled @ weights
    return model._replace(weights=weights, threshold=float(np.quantile(raw, (~good).mean())))


def in_fold(doc_id: Column, folds: int = 5) -> Column:
    """Whether crc32 of the id as text falls in fold 0, which no training sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def train_ranking(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> RankingModel:
    """Fit on at most ``max_labelled`` labelled documents outside the held-out fold, drawn by a hash of their id.

    Labels without a document, and null labels, are ignored."""
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.select("doc_id", text_features("text").alias("x"), "quality").toPandas().sort_values("doc_id")
    return fit_ranking(np.array(rows["x"].tolist(), dtype=float).reshape(-1, len(FEATURES)), rows["quality"].to_numpy() == 1)


def quality_score(text: Column, model: RankingModel) -> Column:
    """Score from 0 to 1 of a whole text; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([features(t or "") for t in texts.tolist()], dtype=float).reshape(-1, len(FEATURES))
        return pd.Series(model.score(rows))

    return score(text)


def classify_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """``documents`` with ``held_out``, ``score`` and ``predicted`` (1 if the score reaches the cut).

    The score depends on the text alone. Repeated rows keep their own row; an empty
    table gives no rows; without usable labels every document is kept."""
    model = train_ranking(documents, labels, max_labelled)
    scored = documents.withColumns({"held_out": in_fold(F.col("doc_id")), "score": quality_score(F.col("text"), model)})
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """``documents`` whose score reaches the cut."""
    return documents.where(quality_score(F.col("text"), train_ranking(documents, labels, max_labelled)) >= CUT)
