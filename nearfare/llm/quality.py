"""Grade documents with an ordinal regression on hashed text.

Ratings are 0 (toxic), 1 (poor) and 2 (good). One weight for each hashed feature moves
a document along a single scale, and ordered thresholds on that scale part the grades
(the cumulative logit model), so a score gives the chance of every grade at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfare.llm.words import word_blocks

FEATURES = 1 << 18
#: Bytes that mark up or decorate text, and those of capital letters.
_SIGNS = np.isin(np.arange(256), np.frombuffer(b"$%&*#!|{}[]<>=_~^\\/@+", np.uint8))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)


@dataclass(frozen=True)
class OrdinalModel:
    """``weights`` by feature, and the rising ``thresholds`` between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Per score, the chance that the grade is above each threshold."""
        return _logistic(scores[:, None] - self.thresholds[None, :])


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the distinct features it has: its words, and in steps how it is written."""
    filled = texts.fill_null("").cast(pa.large_binary())
    for first, words, begins in word_blocks(texts):
        buckets = (words >> np.uint64(40)).astype(np.int64) % (FEATURES - 64) + 64
        for i, (begin, end) in enumerate(zip(begins[:-1], begins[1:], strict=True)):
            own = np.unique(buckets[begin:end])
            data = np.frombuffer(filled[first + i].as_buffer(), np.uint8)
            size = max(1, len(data))
            style = (
                int(12 * min(1.0, 4 * np.count_nonzero(_SIGNS[data]) / size)),
                16 + int(12 * min(1.0, 2 * np.count_nonzero(_CAPITALS[data]) / size)),
                32 + int(12 * len(own) / max(1, end - begin)) if end - begin >= 20 else 31,
                48 + min(12, int(np.log2(1 + end - begin))),
            )
            yield np.concatenate((np.array(style), own))


def fit_quality(documents: DataFrame, labels: DataFrame, most_rows: int = 12_000, seed: int = 42) -> OrdinalModel:
    """Fit on at most about ``most_rows`` labelled documents, chosen by a hash of their ids.

    Labels need ``doc_id, quality, toxic`` (0 or 1; a null toxic counts as 0). Rows without a
    quality, and labels without a document, are left out. With no labelled documents every
    text gets the same score.
    """
    known = labels.where("quality is not null").select(
        "doc_id", F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1).alias("grade")
    )
    share = most_rows / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) < int(share * (1 << 20)))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch["doc_id"], batch["grade"], pa.array(list(text_features(batch["text"])), pa.list_(pa.int32()))],
                ["doc_id", "grade", "features"],
            )

    # The sampled labels have ``most_rows`` rows at most, so each executor can hold them.
    sample = (
        documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
        .mapInArrow(featurize, "doc_id long, grade int, features array<int>")
        .toArrow().combine_chunks().sort_by("doc_id")
    )
    lists = sample["features"].combine_chunks()
    return fit_ordinal(
        lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()), sample["grade"].to_numpy()
    )


def fit_ordinal(
    features: np.ndarray, counts: np.ndarray, grades: np.ndarray, penalty: float = 1.2, steps: int = 150, rate: float = 1.0
) -> OrdinalModel:
    """Maximize the log-likelihood of all rows less ``penalty`` times the size of the weights.

    ``features`` has those of all rows one after another, ``counts`` how many each row has.
    Proximal steps keep the weight of words that say nothing at exactly 0.
    """
    rows, levels = len(grades), 2
    shares = np.array([(np.count_nonzero(grades > k) + 1) / (rows + 2) for k in range(levels)])
    bounds = -np.log(shares / (1 - shares))
    bounds[1] = max(bounds[1], bounds[0] + 0.1)
    weights = np.zeros(FEATURES)
    if not rows:
        return OrdinalModel(weights.astype(np.float32), bounds)
    # Features of very few rows can't be told from chance.
    used = np.bincount(features, minlength=FEATURES) >= min(3, rows)
    row = np.repeat(np.arange(rows), counts)[used[features]]
    feature = features[used[features]]
    known, feature = np.unique(feature, return_inverse=True)
    own = np.zeros(len(known))
    squares, bound_squares = np.full(len(known), 1e-6), np.full(levels, 1e-6)
    edges = np.array([-np.inf, *bounds, np.inf])
    for _ in range(steps):
        score = np.bincount(row, own[feature], rows)
        edges[1:-1] = bounds
        above, below = _logistic(score - edges[grades]), _logistic(score - edges[grades + 1])
        chance = np.maximum(above - below, 1e-9)
        slope = np.bincount(feature, (1 - above - below)[row], len(known)) / rows
        turn = np.array([
            (np.sum((below * (1 - below) / chance)[grades == k]) - np.sum((above * (1 - above) / chance)[grades == k + 1])) / rows
            for k in range(levels)
        ])
        squares += slope**2
        bound_squares += turn**2
        pace = rate / np.sqrt(squares)
        own += pace * slope
        own = np.sign(own) * np.maximum(0, np.abs(own) - pace * penalty / rows)
        bounds = np.sort(bounds + rate * turn / np.sqrt(bound_squares))
    weights[known] = own
    return OrdinalModel(weights.astype(np.float32), bounds)


def quality_score(text: Column, model: OrdinalModel) -> Column:
    """A struct of ``expected_grade`` and ``good_chance`` (of the best grade) for a text; null counts as empty."""
    weights, thresholds = model.weights, model.thresholds

    @F.arrow_udf("struct<expected_grade: double, good_chance: double>")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.array([weights[own].sum(dtype=np.float64) for own in text_features(texts)])
        tails = OrdinalModel(weights, thresholds).tails(scores)
        return pa.StructArray.from_arrays([pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])], ["expected_grade", "good_chance"])

    return score(text)


def grade_documents(documents: DataFrame, model: OrdinalModel, least_chance: float = 0.5) -> DataFrame:
    """Per row: ``doc_id, expected_grade`` (0 to 2), ``good_chance`` and ``keep``: that chance reaches ``least_chance``."""
    return documents.select("doc_id", quality_score(F.col("text"), model).alias("score")).select(
        "doc_id", "score.*", (F.col("score.good_chance") >= least_chance).alias("keep")
    )


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
