"""Stretches of words that repeat with a fixed period, by an enhanced suffix array.

A text such as "buy now buy now buy now buy now" holds a run: a stretch of words with a
smallest period (here 2) that no neighbouring word extends. Runs mark generated or
broken text, and all but their first period can go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RUN_SCHEMA = "array<struct<start: long, length: long, period: long>>"


def block_ranks(ids: np.ndarray) -> list[np.ndarray]:
    """Ranks of the blocks of 1, 2, 4, ... items that start at each place.

    Two places have the same rank at level k only if both blocks of 2**k items lie in the
    sequence and are equal. The last level has no equal blocks; it is the inverse suffix
    array.
    """
    levels = [np.unique(ids, return_inverse=True)[1].astype(np.int64)]
    size = 1
    while levels[-1].max() + 1 < len(ids):
        after = np.full(len(ids), -1, dtype=np.int64)
        after[:-size] = levels[-1][size:]
        keys = levels[-1] * (len(ids) + 1) + after + 1
        levels.append(np.unique(keys, return_inverse=True)[1].astype(np.int64))
        size *= 2
    return levels


def _common_prefixes(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many items the sequences that start at ``a`` and at ``b`` have in common."""
    a, b, last = a.copy(), b.copy(), len(levels[0])
    start = a.copy()
    for k in range(len(levels) - 1, -1, -1):
        inside = np.maximum(a, b) < last
        same = inside & (levels[k][np.minimum(a, last - 1)] == levels[k][np.minimum(b, last - 1)])
        a, b = a + (same << k), b + (same << k)
    return a - start


def _intervals(lcp: list[int]) -> tuple[list[int], list[int]]:
    """For each border between neighbours in the suffix array, the interval that it parts.

    ``lcp[k]`` belongs to the border before suffix k. The border parts the suffixes from
    ``left[k]`` to ``right[k]``, right excluded, that share lcp[k] items. Equal borders part
    an interval one after the other.
    """
    left, right, stack = [0] * len(lcp), [len(lcp)] * len(lcp), []
    for k in range(1, len(lcp)):
        while stack and lcp[stack[-1]] > lcp[k]:
            right[stack.pop()] = k
        left[k] = stack[-1] if stack else 0
        stack.append(k)
    return left, right


def _branching_squares(suffixes: np.ndarray, places: np.ndarray, lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of each square whose first item differs from the item after it.

    For each border of the suffix array the smaller side is looked through: a suffix i in
    it starts or ends a square of the shared depth if i + depth or i - depth lies on the
    other side.
    """
    left, right = (np.array(side) for side in _intervals(lcp.tolist()))
    border = np.flatnonzero(lcp > 0)
    left, right, depth = left[border], right[border], lcp[border]
    low = border - left <= right - border
    first, last = np.where(low, left, border), np.where(low, border, right)
    other_first, other_last = np.where(low, border, left), np.where(low, right, border)
    count = last - first
    which = np.repeat(np.arange(len(border)), count)
    i = suffixes[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[which]]
    squares = []
    for step in (depth[which], -depth[which]):
        j = i + step
        inside = (j >= 0) & (j < len(suffixes))
        place = places[np.where(inside, j, 0)]
        found = inside & (place >= other_first[which]) & (place < other_last[which])
        squares.append((np.minimum(i, j)[found], depth[which][found]))
    starts, periods = (np.concatenate(part) for part in zip(*squares))
    return starts, periods


def periodic_runs(ids: np.ndarray, repeats: int = 4, least: int = 6) -> np.ndarray:
    """The runs of ``ids`` as rows (start, length, period), by start, then period.

    A run has a smallest period q, a length of at least max(least, repeats * q), and no
    neighbouring item extends it. ``repeats`` is 2 or more.
    """
    none = np.zeros((0, 3), dtype=np.int64)
    if len(ids) < max(least, repeats):
        return none
    levels = block_ranks(ids)
    # A run's items return one period later, all but the last period: a repeated block of this size at least.
    returning = min(max(least - q, (repeats - 1) * q) for q in range(1, least + 1))
    if 1 << (len(levels) - 1) <= returning:
        return none
    places = levels[-1]
    suffixes = np.argsort(places)
    lcp = np.zeros(len(ids), dtype=np.int64)
    lcp[1:] = _common_prefixes(levels, suffixes[:-1], suffixes[1:])
    starts, periods = _branching_squares(suffixes, places, lcp)

    # The square ends its run. Rotated to the left as far as it goes, it gives the start.
    ends, starts = starts + 2 * periods, starts.copy()
    for k in range(len(levels) - 1, -1, -1):
        before = starts - (1 << k)
        at = np.maximum(before, 0)
        starts = np.where((before >= 0) & (levels[k][at] == levels[k][at + periods]), before, starts)
    lengths = ends - starts
    long = lengths >= np.maximum(least, repeats * periods)
    runs = np.stack([starts, lengths, periods], axis=1)[long]
    # Squares of a multiple of the period end in the same run; the smallest period stays.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), dtype=bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(text: str | None, repeats: int = 4, least: int = 6) -> tuple[list[bytes], np.ndarray]:
    """The words of a text, which stand between ASCII blanks, and their runs."""
    words = (text or "").encode("utf-8", "replace").split()
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
    return words, periodic_runs(ids, repeats, least)


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, without those after the first period of any run."""
    if len(runs):
        steps = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, repeats: int = 4, least: int = 6) -> DataFrame:
    """Periodic runs of each text, and the text without their repeats.

    Returns doc_id, runs (start, length and period in words, by start, then period) and
    collapsed, the kept words joined by one space, for each row of ``docs``. A run is
    counted if it has at least ``least`` words and ``repeats`` periods. Every row stands
    alone: null texts and texts without a word have no run and an empty ``collapsed``;
    repeated and null ids keep their rows; other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def find(batches):
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for at in range(0, len(batch), 256):
                found = [text_runs(t.as_py(), repeats, least) for t in texts.slice(at, 256)]
                lists = [[dict(zip(("start", "length", "period"), r)) for r in runs.tolist()] for _, runs in found]
                kept = pa.array([collapsed(*f).decode() for f in found], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, 256), pa.array(lists, run_type), kept], ["doc_id", "runs", "collapsed"]
                )

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, runs {RUN_SCHEMA}, collapsed string")
