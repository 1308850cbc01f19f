"""Text quality learned from trusted positives and unlabelled text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.common import ngram_counts, unit_features

BUCKETS = 1024
STEPS = 12


def _shape(text: str, data: bytes) -> list[float]:
    """Shares that tell prose from junk, each from 0 to 1: repeated and distinct words,
    capitals, digits, punctuation, word length, number of words, line ends."""
    words = text.split()
    n, letters = max(len(words), 1), sum(map(len, words))
    bytes_of = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256) / max(len(data), 1)
    marks = bytes_of[33:48].sum() + bytes_of[58:65].sum() + bytes_of[91:97].sum() + bytes_of[123:127].sum()
    return [
        sum(map(str.__eq__, words, words[1:])) / n,
        len(set(words)) / n,
        bytes_of[65:91].sum(),
        bytes_of[48:58].sum(),
        marks,
        min(letters / n / 20, 1.0),
        min(np.log1p(len(words)) / 12, 1.0),
        min(bytes_of[10] * 20, 1.0),
    ]


def features(text: str | None) -> np.ndarray:
    """Hashed case-sensitive n-grams of the whole text, and its shape as steps passed."""
    data = (text or "").encode("utf-8", "replace")
    passed = np.array(_shape(text or "", data))[:, None] > (np.arange(STEPS) / STEPS) ** 2
    return np.concatenate([unit_features(ngram_counts(data, (1, 2), BUCKETS)), passed.ravel() / STEPS**0.5]).astype("f4")


def non_negative_risk_fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600) -> np.ndarray:
    """Weights (the last is the constant) of a logistic model with the least non-negative
    unbiased risk: prior * R+(positives) + max(0, R-(unlabelled) - prior * R-(positives)).

    While the part in max() is below 0, the step leads back up: it would otherwise fall
    without end by learning the positives among the unlabelled rows by heart.
    """
    add_one = lambda x: np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    positive, unlabelled = add_one(positive), add_one(unlabelled)
    weights = np.zeros(positive.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        narrow = weights.astype(positive.dtype)
        of_positive, of_unlabelled = positive @ narrow, unlabelled @ narrow
        # Slopes of the logistic losses for label +1 and label -1.
        up = -positive.T @ (1 / (1 + np.exp(of_positive))) / len(positive)
        down_positive = positive.T @ (1 / (1 + np.exp(-of_positive))) / len(positive)
        down = unlabelled.T @ (1 / (1 + np.exp(-of_unlabelled))) / len(unlabelled) - prior * down_positive
        negative_risk = np.logaddexp(0, of_unlabelled).mean() - prior * np.logaddexp(0, of_positive).mean()
        slope = prior * up + down if negative_risk >= 0 else -down
        slope[:-1] += 1e-5 * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def _vectors(batches):
    for batch in batches:
        vectors = [features(t).tobytes() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("positive"), pa.array(vectors, pa.binary())], ["positive", "features"])


def train(docs: DataFrame, labels: DataFrame, positives: int = 2000, unlabelled: int = 4000) -> np.ndarray | None:
    """Fit the quality model; None if there is no trusted positive or no document.

    ``labels(doc_id, quality)`` names the trusted positives (quality 1); its share of
    them among non-null labels estimates the class prior. Other documents are used as
    unlabelled text. The sample is bounded: the ``positives`` and ``unlabelled``
    documents with the smallest hashes of their id, whose whole texts the tasks turn
    into one vector each.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    if not prior:
        return None
    ids = lambda rows, seed, n: (
        rows.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(n)
    )
    chosen = ids(known.where("quality = 1"), 1, positives).withColumn("positive", F.lit(True)).union(
        ids(docs, 2, unlabelled).withColumn("positive", F.lit(False))
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("positive", "text")
    rows = texts.mapInArrow(_vectors, "positive boolean, features binary").toPandas().sort_values(["positive", "features"])
    vectors = np.frombuffer(b"".join(rows["features"]), dtype="f4").reshape(len(rows), -1)
    trusted = rows["positive"].to_numpy(dtype=bool)
    if trusted.all() or not trusted.any():
        return None
    return non_negative_risk_fit(vectors[trusted], vectors[~trusted], min(prior, 0.99))


def score(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """Quality from 0 to 1 of every whole text: doc_id, score.

    A null text counts as empty, and empty texts are scored too. Without a model every
    score is 0.5. Each row is scored by its own text, whatever its doc_id.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rate(batches):
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5)
            if weights is not None:
                for i, text in enumerate(batch.column("text")):
                    scores[i] = 1 / (1 + np.exp(-np.clip(features(text.as_py()) @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rate, f"doc_id {kind}, score double")
