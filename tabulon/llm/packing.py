"""Packing documents into training sequences along a space-filling curve."""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.common import ngram_counts, sliced, unit_features
from tabulon.llm.tokens import WordIds

DIMENSIONS = 4
BITS = 12
BUCKETS = 1024
END_OF_DOCUMENT = 2
PIECE_ROWS = 2000
TIE_BITS = 14
SAMPLED = 50


@lru_cache(1)
def word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


@lru_cache(1)
def projection() -> np.ndarray:
    return np.random.default_rng(11).standard_normal((BUCKETS, DIMENSIONS))


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each point (a row of integers below 2**bits) along the Hilbert curve.

    Undoes the curve's rotations from the highest bit down, then interleaves the Gray
    code's bits; every step works on all points at once.
    """
    x = points.astype(np.int64).T.copy()
    dimensions = len(x)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(dimensions):
            high = (x[i] >> bit & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(high, x[0] ^ below, x[0] ^ swap)
            x[i] ^= swap if i else 0
    for i in range(1, dimensions):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dimensions):
            keys = keys << 1 | (x[i] >> bit & 1)
    return keys


def _curve_keys(batches):
    """Puts each document's place on the curve before its columns.

    The place is the Hilbert key of the whole text's hashed trigrams, projected, and below
    it some bits of a hash of the id, which spread a large group of copies.
    """
    for batch in sliced(batches):
        vectors = np.zeros((batch.num_rows, BUCKETS), dtype=np.float32)
        for i, text in enumerate(batch.column("text")):
            vectors[i] = unit_features(ngram_counts((text.as_py() or "").lower().encode("utf-8", "replace"), (3,), BUCKETS))
        # The few shared trigrams of a language dominate; tanh keeps the projections within the cube.
        near = np.tanh(vectors @ projection())
        cells = ((near + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)
        places = hilbert_keys(cells) << TIE_BITS | batch.column("tie").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(places), *batch.columns[:-1]], ["place", "doc_id", "text"])


def _stretch_ends(docs: DataFrame, schema: str, stretches: int) -> np.ndarray:
    """Places that cut the curve into stretches of about as many documents each.

    They are estimated on a random sample, and only decide which task packs a document.
    """
    if stretches == 1:
        return np.array([], dtype=np.int64)
    share = min(1.0, SAMPLED * stretches / max(docs.count(), 1))
    steps = [i / stretches for i in range(1, stretches)]
    sampled = docs.sample(share, seed=3).mapInArrow(_curve_keys, schema)
    return np.array(sampled.agg(F.percentile_approx("place", steps, 10_000)).first()[0] or [], dtype=np.int64)


def pack(docs: DataFrame, tokenizer_path: str, size: int = 4096) -> DataFrame:
    """Token sequences of at most ``size``, filled with documents that are alike.

    Returns a row for each piece: doc_id, start (tokens of the document before it),
    length, token_ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset (tokens of the sequence before it). A document's tokens end with id 2; a null
    or empty text has that id alone. Rows with a null or repeated doc_id are packed as
    documents of their own. No rows give no pieces.

    Documents are dealt out to stretches of the Hilbert curve and sorted along it. Each task streams over
    its stretch, tokenizes, and cuts the stream into full sequences. The
    rest at the end of a stretch goes in sequences of falling powers of two, which need
    no padding either. Texts are shuffled once and tokenized once, after the shuffle.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    vocabulary = Path(tokenizer_path).read_text(encoding="utf-8")
    schema = f"place long, doc_id {kind}, text string"
    tied = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(1 << TIE_BITS)).alias("tie"))
    stretches = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = _stretch_ends(tied, schema, stretches)

    def dealt(batches):
        for batch in _curve_keys(batches):
            stretch = np.searchsorted(ends, batch.column("place").to_numpy(), side="right")
            yield batch.append_column("stretch", pa.array(stretch.astype(np.int32)))

    along = (
        tied.mapInArrow(dealt, schema + ", stretch int")
        .repartitionById(stretches, "stretch")
        .sortWithinPartitions("place", "doc_id", F.xxhash64("text"))
    )

    names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    types = [None, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def rows(pieces, id_type):
        columns = zip(*pieces)
        return pa.RecordBatch.from_arrays([pa.array(c, t or id_type) for c, t in zip(columns, types)], names)

    def fill(batches):
        encode = word_ids(vocabulary)
        sequence, id_type = TaskContext.get().partitionId() << 40, pa.int64()
        open_pieces, used, done = [], 0, []
        for batch in batches:
            id_type = batch.column("doc_id").type
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                tokens, start = encode.ids(text.as_py() or "") + end, 0
                total, doc_id = len(tokens) // 4, doc_id.as_py()
                while start < total:
                    length = min(total - start, size - used)
                    open_pieces.append((doc_id, start, length, tokens[4 * start : 4 * (start + length)], total, sequence, used))
                    start, used = start + length, used + length
                    if used == size:
                        done, open_pieces, used, sequence = done + open_pieces, [], 0, sequence + 1
                if len(done) >= PIECE_ROWS:
                    yield rows(done, id_type)
                    done = []
        done += in_powers_of_two(open_pieces, used)
        if done:
            yield rows(done, id_type)

    return along.select("doc_id", "text").mapInArrow(
        fill,
        f"doc_id {kind}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long",
    )


def in_powers_of_two(pieces: list[tuple], total: int) -> list[tuple]:
    """The pieces of one unfilled sequence, cut again into sequences of falling powers of two."""
    cut_pieces, room, used = [], 1 << max(total.bit_length() - 1, 0), 0
    sequence = pieces[0][5] if pieces else 0
    for doc_id, start, length, tokens, doc_tokens, _, _ in pieces:
        taken = 0
        while taken < length:
            now = min(length - taken, room - used)
            cut_pieces.append(
                (doc_id, start + taken, now, tokens[4 * taken : 4 * (taken + now)], doc_tokens, sequence, used)
            )
            taken, used = taken + now, used + now
            if used == room:
                total, used, sequence = total - room, 0, sequence + 1
                room = 1 << max(total.bit_length() - 1, 0)
    return cut_pieces
