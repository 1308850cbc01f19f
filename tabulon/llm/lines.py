"""Removal of lines that repeat across documents, by a sharded minimal perfect hash."""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulon.llm.common import checkpointed, sliced

BLANK = " \t\n\v\f\r"
SHARD_KEYS = 200_000
GROUP_PROBES = 500_000


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys: each gets its own index below their number.

    Each level has a bit array somewhat larger than the keys left over. A key that alone
    hits a bit stays there; those that meet go to the next level. A key's index is the
    number of bits set before its own, over all levels. The bits alone make up the hash.
    """

    def __init__(self, bits: list[np.ndarray]):
        self.levels, before = [], 0
        for alone in bits:
            self.levels.append((alone, before + np.cumsum(alone) - alone))
            before += int(alone.sum())

    @classmethod
    def over(cls, keys: np.ndarray, room: float = 1.5) -> PerfectHash:
        bits = []
        while len(keys):
            size = int(len(keys) * room) + 1
            slots = cls._slots(keys, len(bits), size)
            bits.append(np.bincount(slots, minlength=size) == 1)
            keys = keys[~bits[-1][slots]]
        return cls(bits)

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Each key's index; for a key that was not given, any index or -1."""
        found, rest = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, rank) in enumerate(self.levels):
            slots = self._slots(keys[rest], level, len(alone))
            here = alone[slots]
            found[rest[here]] = rank[slots[here]]
            rest = rest[~here]
        return found


def line_keys(text: str, min_chars: int) -> list[int | None]:
    """A signed 64-bit hash for each line, None if its key is too short.

    The key is the line without blanks at both ends, A-Z lower-cased.
    """
    keys = []
    for line in text.split("\n"):
        line = line.strip(BLANK)
        keys.append(
            xxhash.xxh3_64_intdigest(line.encode("utf-8", "replace").lower()) - (1 << 63) if len(line) >= min_chars else None
        )
    return keys


def _line_table(docs: DataFrame, min_chars: int) -> DataFrame:
    """(line, doc_id) for each distinct long line of each row."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def lines(batches):
        for batch in batches:
            found = [(set(line_keys(t or "", min_chars)) - {None}) for t in batch.column("text").to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            hashes = pa.array([h for f in found for h in f], pa.int64())
            yield pa.RecordBatch.from_arrays([hashes, batch.column("doc_id").take(pa.array(rows))], ["line", "doc_id"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(lines, f"line long, doc_id {kind}")


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _index(shard: pd.DataFrame) -> pd.DataFrame:
    """The arrays of one shard as one row, without its keys.

    These are the bits of the perfect hash and, by index, each line's fingerprint, number of
    documents and last document, in the smallest types that hold them.
    """
    keys = shard["line"].to_numpy(dtype=np.int64).view(np.uint64)
    hashed = PerfectHash.over(keys)
    order = np.argsort(hashed.index(keys))
    counts = shard["documents"].to_numpy()[order]
    arrays = {f"bits{i}": np.packbits(alone) for i, (alone, _) in enumerate(hashed.levels)}
    file = io.BytesIO()
    np.savez(
        file,
        sizes=np.array([len(alone) for alone, _ in hashed.levels]),
        prints=_fingerprints(keys)[order],
        counts=counts.astype(np.min_scalar_type(counts.max())),
        last=shard["last_doc"].to_numpy()[order],
        **arrays,
    )
    return pd.DataFrame({"shard": shard["shard"].iloc[:1], "arrays": [file.getvalue()]})


def _probe(min_docs: int):
    """Looks a group of lines up in the arrays of its shard; gives those to drop."""

    def look_up(probes: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        arrays = np.load(io.BytesIO(shard["arrays"].iloc[0]))
        hashed = PerfectHash([np.unpackbits(arrays[f"bits{i}"], count=n).astype(bool) for i, n in enumerate(arrays["sizes"])])
        prints, counts, last = arrays["prints"], arrays["counts"], arrays["last"]
        asked = probes["line"].to_numpy(dtype=np.int64).view(np.uint64)
        at = hashed.index(asked)
        known = (at >= 0) & (prints[at] == _fingerprints(asked))
        return probes.loc[known & (counts[at] >= min_docs) & (last[at] != probes["doc_id"].to_numpy()), ["doc_id", "line"]]

    return look_up


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Each document without the long lines that many documents repeat.

    A line's key is the line without blanks at both ends, A-Z lower-cased. A key of at
    least ``min_chars`` code points found in at least ``min_docs`` documents loses its
    lines everywhere but in the largest doc_id that holds it. Returns the columns ``keep``,
    text (the lines that stay, joined by \\n), n_lines (before) and n_dropped for each row.

    A null or empty text is one empty line, which stays. Rows that share a doc_id count
    as one document. A row with a null doc_id neither counts nor loses lines. Keys are
    compared by 64-bit hashes. A kept column with the name of a result gives way to it.

    The distinct line hashes are counted and dealt out over shards of bounded size. Each
    shard's minimal perfect hash is built once. It indexes compact arrays of fingerprints,
    document counts and last documents, which are stored without the lines and probed by the
    documents. A shard that holds a very frequent line is probed by several groups, each of
    bounded size.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    lines = checkpointed(_line_table(docs, min_chars))
    counted = checkpointed(lines.groupBy("line").agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("last_doc")))
    shards = max(1, -(-counted.count() // SHARD_KEYS))
    shard = F.pmod(F.xxhash64("line"), F.lit(shards)).alias("shard")
    groups = lines.groupBy(shard).agg(F.ceil(F.count("*") / GROUP_PROBES).alias("groups"))
    probes = (
        lines.select("*", shard)
        .join(groups, "shard")
        .select("shard", F.pmod(F.xxhash64("doc_id", "line"), "groups").alias("part"), "doc_id", "line")
    )
    arrays = checkpointed(counted.select("*", shard).groupBy("shard").applyInPandas(_index, "shard long, arrays binary"))
    arrays = arrays.join(groups, "shard").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    # Both sides come from the same lines; fresh names keep their columns apart.
    arrays = arrays.select(*[F.col(c).alias(c) for c in ("shard", "part", "arrays")])
    dropped = (
        probes.groupBy("shard", "part")
        .cogroup(arrays.groupBy("shard", "part"))
        .applyInPandas(_probe(min_docs), f"doc_id {kind}, line long")
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("dropped"))
    )

    def rebuild(batches):
        for batch in sliced(batches):
            texts, totals, losses = [], [], []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("dropped").to_pylist()):
                text = text or ""
                kept = rows = text.split("\n")
                if gone:
                    gone = set(gone)
                    kept = [r for r, k in zip(rows, line_keys(text, min_chars)) if k not in gone]
                texts.append("\n".join(kept))
                totals.append(len(rows))
                losses.append(len(rows) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("kept"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(losses, pa.int64())],
                ["kept", *found],
            )

    found = ("text", "n_lines", "n_dropped")
    kept = docs.select("doc_id", "text", F.struct(*[c for c in keep if c not in found]).alias("kept"))
    schema = StructType([kept.schema["kept"], *StructType.fromDDL("text string, n_lines long, n_dropped long")])
    return kept.join(dropped, "doc_id", "left").mapInArrow(rebuild, schema).select("kept.*", *found)
