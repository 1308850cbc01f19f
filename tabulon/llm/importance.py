"""Documents drawn to resemble a target collection, by hashed n-gram importance weights.

Features are the runs of one to three words, counted in hashed buckets over the whole corpus
and over the target texts. A document weighs more the more its features lean towards the
target; random noise of a Gumbel distribution then turns the highest scores into a weighted
draw without replacement.
"""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.common import checkpointed

LONGEST = 3
# ASCII letters and digits and all that is not ASCII make words; A-Z count as a-z.
WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
# From each blank on, the next word alone, with one and with two words after it.
SPANS = regex.compile(rb" ((([^ ]+) [^ ]+) [^ ]+)(?= )")
# Two words that no text holds close it, so that the last words start spans too.
CLOSING = b" \x00 \x00 "


def ngram_buckets(text: str | None, buckets: int = 10_000) -> tuple[int, np.ndarray]:
    """How many words a text has, and the bucket of each of its features, repeats included.

    A feature is one to three consecutive words joined by one space; its bucket is the CRC-32
    of its UTF-8 bytes modulo ``buckets``.
    """
    words = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
    spaced = b" " + b" ".join(words) + CLOSING
    found = SPANS.finditer(spaced, overlapped=True) if words else ()
    hashes = np.fromiter((zlib.crc32(span) for match in found for span in match.groups()), np.uint32, LONGEST * len(words))
    inside = np.ones((len(words), LONGEST), dtype=bool)
    for left in range(1, min(LONGEST, len(words) + 1)):
        inside[-left, : LONGEST - left] = False
    return len(words), (hashes[inside.ravel()] % buckets).astype("<u4" if buckets > 1 << 16 else "<u2")


def _features(docs: DataFrame, buckets: int) -> DataFrame:
    """doc_id, n_words and the buckets of all features, packed, for each row."""

    def hashed(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = [ngram_buckets(t.as_py(), buckets) for t in part.column("text")]
                counts, packed = pa.array([n for n, _ in found], pa.int64()), pa.array([f.tobytes() for _, f in found], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), counts, packed], ["doc_id", "n_words", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, n_words long, features binary")


def _unpacked(features: pa.Scalar, buckets: int) -> np.ndarray:
    return np.frombuffer(features.as_py(), dtype="<u4" if buckets > 1 << 16 else "<u2")


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds; each task adds its own up first."""

    def added(batches):
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for packed in batch.column("features"):
                counts += np.bincount(_unpacked(packed, buckets), minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    totals = np.zeros(buckets, dtype=np.int64)
    for row in features.select("features").mapInArrow(added, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[row[0]] = row[1]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus."""
    all_corpus, all_target, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        dtype=np.int64,
    )


def gumbel_noise(doc_id, seed: int) -> int:
    """Thousandths of a Gumbel variable that depends on the id and the seed alone."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / (1 << 32))))


def _ranked(rows: DataFrame, order: list) -> DataFrame:
    """``rows`` with their place, from 1, in a total order, found without one task for all.

    Rows are sorted by ranges. A row's place is its place in its range plus the rows of the
    ranges before it.
    """
    placed = checkpointed(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()))
    parts = placed.groupBy(F.shiftright("place", 33).alias("part")).agg(F.count("*").alias("held"))
    before = F.sum("held").over(Window.orderBy("part")) - F.col("held")
    starts = F.broadcast(parts.select("part", before.alias("before")))
    within = F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.join(starts, F.shiftright("place", 33) == F.col("part")).withColumn("place", F.col("before") + within + 1).drop("part", "before")


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, buckets: int = 10_000) -> DataFrame:
    """A draw of ``percent`` per cent of the documents, weighted towards the ``target`` texts.

    Returns doc_id, n_features, weight, score and rank for each row of ``docs``; rank counts
    from 1 in falling order of score, ties going to the smaller doc_id, and is null for rows
    that were not drawn. Only documents of at least ``min_words`` words can be drawn, and the
    per cent are of these, rounded down.

    A null text has no feature. A row with a null doc_id is weighed, but has no score and is
    never drawn. Rows that repeat a doc_id each count. An empty target weighs by rarity in
    the corpus alone. Other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    features = checkpointed(_features(docs, buckets))
    texts = target.select(F.lit(0).alias("doc_id"), "text")
    gains = bucket_gains(_bucket_counts(features, buckets), _bucket_counts(_features(texts, buckets), buckets))

    def weighed(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            found = [_unpacked(packed, buckets) for packed in batch.column("features")]
            weights = [int(gains[f].sum()) for f in found]
            scores = [None if i is None else w + gumbel_noise(i, seed) for i, w in zip(ids, weights)]
            columns = [batch.column("n_words"), *(pa.array(c, pa.int64()) for c in (map(len, found), weights, scores))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "weight", "score"])

    scored = features.mapInArrow(weighed, f"doc_id {kind}, n_words long, n_features long, weight long, score long")
    scored = checkpointed(scored.withColumn("eligible", (F.col("n_words") >= min_words) & F.col("score").isNotNull()))
    drawn = scored.where("eligible").count() * percent // 100
    ranked = _ranked(scored, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")])
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
