"""Helpers shared by the corpus operators: lineage cuts and hashed n-gram features."""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20
# Rows of an Arrow batch whose features are held at once.
SLICE_ROWS = 512


def sliced(batches):
    """Arrow batches in parts of at most SLICE_ROWS rows, so that what is made of them stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    The folder is the session's ``spark.checkpoint.dir``. Only a session without one
    (a local run) gets a scratch folder.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tabulon-"))
    return df.checkpoint()


def ngram_counts(data: bytes, sizes: tuple[int, ...], buckets: int) -> np.ndarray:
    """Counts of the byte n-grams of all ``data``, hashed to ``buckets`` (a power of two).

    Long texts are read in slices that overlap by one n-gram, so memory stays bounded.
    """
    counts = np.zeros(buckets, dtype=np.float64)
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    whole = np.frombuffer(data, dtype=np.uint8)
    for size in sizes:
        for start in range(0, max(len(whole) - size + 1, 0), SLICE_BYTES):
            part = whole[start : start + SLICE_BYTES + size - 1].astype(np.uint32)
            rolled = part[: len(part) - size + 1] + np.uint32(size)
            for k in range(1, size):
                rolled = rolled * np.uint32(0x01000193) + part[k : len(part) - size + 1 + k]
            rolled = (rolled * np.uint32(0x9E3779B1)) >> shift
            counts += np.bincount(rolled, minlength=buckets)
    return counts


def unit_features(counts: np.ndarray) -> np.ndarray:
    """Square-root frequencies scaled to length 1; all zeros stay so."""
    total = counts.sum()
    return np.sqrt(counts / total if total else counts).astype(np.float32)
