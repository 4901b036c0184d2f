"""A toxicity classifier that does not react to the mention of a group."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 12_000
FEATURES = 4_000
LEAST_DOCUMENTS = 3
CACHED_WORDS = 500_000
THRESHOLD = 0.3

# Terms that name a group; those of one line are swapped for one another.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("woman", "man"),
    ("women", "men"),
    ("female", "male"),
    ("immigrant", "native"),
    ("immigrants", "natives"),
    ("african", "european", "american", "arab", "chinese", "mexican", "indian"),
    ("disabled", "deaf", "blind"),
    ("old", "young"),
)

WORDS = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[int]:
    """Hashes of a word and of its first four and five letters, which
    inflected forms share."""
    return [crc32(word.encode()), crc32(f"{word[:4]}-".encode()), crc32(f"{word[:5]}-".encode())]


def swaps(groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> dict[str, str]:
    return {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}


def text_features(words: set[str]) -> np.ndarray:
    return np.unique(np.array([f for word in words for f in word_features(word)], dtype=np.uint32))


@dataclass
class Example:
    """Feature hashes of a text and of the text with its groups swapped."""

    features: np.ndarray
    swapped: np.ndarray
    toxic: int


def occurrences(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ``rows`` and how often each occurs."""
    return np.unique(np.concatenate([np.array([], dtype=np.uint32), *rows]), return_counts=True)


def informative(examples: list[Example], most: int) -> np.ndarray:
    """The features whose presence tells most about the label (log-likelihood
    ratio), among those in at least ``LEAST_DOCUMENTS`` examples."""
    if not examples:
        return np.array([], dtype=np.uint32)
    found, counts = zip(*(occurrences([e.features for e in examples if e.toxic == label]) for label in (1, 0)))
    features = np.union1d(*found)
    toxic, clean = np.zeros(len(features)), np.zeros(len(features))
    for total, own, count in zip((toxic, clean), found, counts, strict=True):
        total[np.searchsorted(features, own)] = count
    n_toxic = max(1, sum(e.toxic for e in examples))
    n_clean = max(1, len(examples) - n_toxic)
    # Of a feature's texts, the toxic ones against what the base rate expects.
    n, rate = toxic + clean, n_toxic / (n_toxic + n_clean)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.nan_to_num(toxic * np.log(toxic / (n * rate))) + np.nan_to_num(clean * np.log(clean / (n * (1 - rate))))
    gain[n < LEAST_DOCUMENTS] = 0
    best = np.argsort(-gain, kind="stable")[:most]
    return np.sort(features[best[gain[best] > 6]])


class Sparse:
    """Rows of a 0/1 matrix by the places of their ones, with a sign each."""

    def __init__(self, rows: list[np.ndarray], signs: list[np.ndarray] | None, width: int):
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.place = np.concatenate(rows).astype(np.int64) if rows else np.array([], dtype=np.int64)
        self.sign = np.concatenate(signs) if signs else np.ones(len(self.place))
        self.shape = len(rows), width

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights=weights[self.place] * self.sign, minlength=self.shape[0])

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.place, weights=errors[self.row] * self.sign, minlength=self.shape[1])


@dataclass
class ToxicityModel:
    """Weights of the features that a text may have."""

    weights: dict[int, float]
    bias: float

    def scorer(self) -> Callable[[str | None], float]:
        """A function from a text to its score. It remembers what it has
        found for up to ``CACHED_WORDS`` words at a time."""
        known: dict[str, tuple[int, ...]] = {}

        def score(text: str | None) -> float:
            active: set[int] = set()
            for word in set(WORDS.findall((text or "").lower())):
                found = known.get(word)
                if found is None:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    found = known[word] = tuple(f for f in word_features(word) if f in self.weights)
                if found:
                    active.update(found)
            logit = self.bias + sum(self.weights[f] for f in sorted(active))
            return float(1 / (1 + np.exp(-np.clip(logit, -40, 40))))

        return score


def fit(examples: list[Example], counterfactual: float = 1.0, ridge: float = 0.002, features: int = FEATURES, steps: int = 400) -> ToxicityModel:
    """Logistic regression whose loss adds, for every example that names a
    group, ``counterfactual`` x (change of its logit when groups are
    swapped)^2. A weight on a group's name alone then costs more than it
    explains. Without examples of both labels, every text gets the share of
    toxic ones.
    """
    toxic = np.array([e.toxic for e in examples], dtype=float)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = float(np.log(share / (1 - share)))
    chosen = informative(examples, features)
    if not len(chosen):
        return ToxicityModel({}, bias)

    def places(found: np.ndarray) -> np.ndarray:
        return np.searchsorted(chosen, found[np.isin(found, chosen)])

    rows = Sparse([places(e.features) for e in examples], None, len(chosen))
    pairs = [(places(np.setdiff1d(e.features, e.swapped)), places(np.setdiff1d(e.swapped, e.features))) for e in examples if len(e.swapped)]
    changes = Sparse([np.concatenate(p) for p in pairs], [np.concatenate([np.ones(len(a)), -np.ones(len(b))]) for a, b in pairs], len(chosen))
    weights, mean, square, mean_b, square_b = np.zeros(len(chosen)), 0.0, 0.0, 0.0, 0.0
    for step in range(1, steps + 1):  # Adam
        errors = 1 / (1 + np.exp(-np.clip(rows.times(weights) + bias, -40, 40))) - toxic
        slope = rows.back(errors) / len(toxic) + ridge * weights
        if pairs:
            slope += 2 * counterfactual * changes.back(changes.times(weights)) / len(pairs)
        slope_b = errors.mean()
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        mean_b, square_b = 0.9 * mean_b + 0.1 * slope_b, 0.99 * square_b + 0.01 * slope_b**2
        rate, high, low = 0.05, 1 - 0.9**step, 1 - 0.99**step
        weights = weights - rate * (mean / high) / (np.sqrt(square / low) + 1e-8)
        bias -= float(rate * (mean_b / high) / (np.sqrt(square_b / low) + 1e-8))
    return ToxicityModel(dict(zip(chosen.tolist(), weights.tolist(), strict=True)), bias)


def examples_of(documents: DataFrame, labels: DataFrame, sample_rows: int) -> list[Example]:
    """At most ``sample_rows`` labelled documents, chosen by a hash of their
    id, as feature hashes; the texts stay on the executors."""
    sample = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.max("toxic").alias("_toxic"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(sample_rows)
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
    other = swaps()

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [set(WORDS.findall((text or "").lower())) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["_id"],
                "toxic": batch["_toxic"],
                "features": [text_features(words).tobytes() for words in found],
                "swapped": [text_features({other.get(w, w) for w in words}).tobytes() if words & other.keys() else b"" for words in found],
            })

    rows = labelled.mapInPandas(features, "doc_id long, toxic int, features binary, swapped binary").toPandas()
    rows = rows.sort_values(["doc_id", "features"])  # the order of arrival varies
    return [
        Example(np.frombuffer(f, np.uint32), np.frombuffer(s, np.uint32), int(t))
        for f, s, t in zip(rows["features"], rows["swapped"], rows["toxic"], strict=True)
    ]


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on up to ``sample_rows`` of the documents that ``labels`` (doc_id,
    toxic) marks 0 or 1. Of repeated labels the higher counts."""
    return fit(examples_of(documents, labels, sample_rows))


def toxicity(model: ToxicityModel) -> Callable[[str], Column]:
    """The model as a column function of a text, 0 to 1. Missing and empty
    texts get the score of a text without any known word."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score_text = model.scorer()
        for texts in batches:
            yield texts.map(score_text, na_action=None).astype(float)

    return score


def without_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` that score below ``threshold``."""
    return documents.where(toxicity(model)("text") < threshold)
