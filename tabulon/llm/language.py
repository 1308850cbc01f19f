"""Language identification with error-correcting output codes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import StructType

from tabulon.llm.common import ngram_counts, sliced, unit_features

LETTER = regex.compile(r"\p{L}")
SIZES = (1, 2, 3)
BUCKETS = 4096
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``codes`` has a row of +1 and -1 for each language, ``weights`` a column for each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def losses(self, features: np.ndarray) -> np.ndarray:
        """Logistic loss of each row's bit margins against each language's codeword."""
        margins = features @ self.weights[:-1] + self.weights[-1]
        return np.logaddexp(0, -margins[:, None, :] * self.codes[None]).sum(axis=2)


def codewords(count: int, seed: int = 7) -> np.ndarray:
    """A +1/-1 codeword for each of ``count`` classes, far apart from each other.

    Up to 7 classes get every split of the classes in two, once. More get the best of
    several random codes by the smallest distance between two words.
    """
    if count <= 7:
        splits = range(1, max(2, 1 << max(count - 1, 0)))
        return np.array([[1 if s >> c & 1 else -1 for s in splits] for c in range(count)], dtype=np.float64)
    random, bits = np.random.default_rng(seed), 15 * int(np.ceil(np.log2(count)))
    tries = [random.choice([-1.0, 1.0], size=(count, bits)) for _ in range(50)]
    return max(tries, key=lambda code: -np.max(code @ code.T - 2 * bits * np.eye(count)))


def _features(text: str) -> np.ndarray:
    return unit_features(ngram_counts(text.lower().encode("utf-8", "replace"), SIZES, BUCKETS))


def _sample_features(batches):
    for batch in batches:
        texts, languages = (batch.column(k).to_pylist() for k in (0, 1))
        rows = [(x, _features(t).tobytes()) for t, x in zip(texts, languages) if LETTER.search(t)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())],
            ["label", "features"],
        )


def train(docs: DataFrame, per_language: int = 500, steps: int = 300) -> LanguageModel:
    """Fit one logistic n-gram classifier for each codeword bit.

    Learns from ``doc_id``, ``text`` and ``lang`` of ``docs``; rows where one is null are
    left out. The sample is bounded: of each language, the ``per_language`` documents
    with the smallest hash of their id. Their whole texts are read by the tasks, and the
    driver gets one feature vector each.
    """
    labelled = docs.select("doc_id", "text", "lang").dropna()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    )
    texts = labelled.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").select("text", "lang")
    rows = texts.mapInArrow(_sample_features, "label string, features binary").toPandas().sort_values(["label", "features"])
    languages = sorted(set(rows["label"]))
    codes = codewords(len(languages))
    if not languages:
        return LanguageModel([], codes, np.zeros((BUCKETS + 1, 1)))
    inputs = np.stack([np.frombuffer(x, dtype=np.float32) for x in rows["features"]])
    classes = np.searchsorted(languages, rows["label"].to_numpy(dtype=str))
    share = 1 / np.bincount(classes)[classes] / len(languages)
    targets = codes[classes].astype(np.float32)
    weights, speed = np.zeros((BUCKETS + 1, codes.shape[1]), dtype=np.float32), 0.0
    for _ in range(steps):
        margins = inputs @ weights[:-1] + weights[-1]
        push = (targets / (1 + np.exp(np.clip(targets * margins, -30, 30))) * share[:, None]).astype(np.float32)
        speed = 0.9 * speed + np.vstack([inputs.T @ push, push.sum(axis=0)]) - 1e-6 * weights
        weights = weights + 20 * speed
    return LanguageModel(languages, codes, weights)


def predict(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",), margin: float = 0.05) -> DataFrame:
    """The language of every whole text: the columns ``keep``, lang_pred, score, ambiguous.

    The codeword with the least total loss wins. ``score`` is its share of
    exp(-loss) over all languages; ``ambiguous`` says that the runner-up's loss is
    within ``margin`` for each bit. A null text, one without a letter, and every text
    if the model knows no language give ``und``, score 0 and not ambiguous. Rows with a
    null or repeated doc_id are predicted like any other, each by its own text. A kept column
    with the name of a result gives way to it.
    """
    found = ("lang_pred", "score", "ambiguous")
    keep = tuple(c for c in keep if c not in found)
    kept = docs.select(*keep)

    def decide(batches):
        for batch in sliced(batches):
            texts = batch.columns[-1].to_pylist()
            known = [i for i, t in enumerate(texts) if t and model.languages and LETTER.search(t)]
            names, scores, close = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
            for start in range(0, len(known), 512):
                part = known[start : start + 512]
                losses = model.losses(np.stack([_features(texts[i]) for i in part]))
                ranked = np.sort(losses, axis=1)
                scores[part] = 1 / np.exp(ranked[:, :1] - losses).sum(axis=1)
                if len(model.languages) > 1:
                    close[part] = ranked[:, 1] - ranked[:, 0] < margin * model.codes.shape[1]
                for i, best in zip(part, losses.argmin(axis=1)):
                    names[i] = model.languages[best]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores), pa.array(close)],
                [*keep, *found],
            )

    schema = StructType([*kept.schema, *StructType.fromDDL("lang_pred string, score double, ambiguous boolean")])
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(decide, schema)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text falls in ``fold``; a null id is in no fold."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))
