"""Near-duplicate embeddings by random-hyperplane hashing, confirmed by exact cosine."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.common import checkpointed
from tabulon.llm.components import connected_components

BLOCK_ROWS = 1024
BUCKET_ROWS = 64


@lru_cache(8)
def _planes(dimensions: int, tables: int, bits: int) -> np.ndarray:
    return np.random.default_rng(dimensions).standard_normal((dimensions, tables * bits))


def sign_codes(vectors: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """For each vector and table, the sides of ``bits`` random planes that it lies on, as one number."""
    sides = vectors @ _planes(vectors.shape[1], tables, bits) > 0
    return sides.reshape(len(vectors), tables, bits) @ (1 << np.arange(bits))


def tables_for(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """(tables, bits): bits keep the mean bucket small as rows grow, and tables keep the
    chance that two vectors at the threshold ever meet at ``recall``."""
    bits = max(4, round(math.log2(max(rows, 1) / BUCKET_ROWS)))
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - meet)), bits


def _usable(vector) -> bool:
    return bool(vector) and None not in vector and all(map(math.isfinite, vector)) and any(vector)


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, scaled first so that no square overflows or vanishes."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compare_block(rows: np.ndarray, vectors: np.ndarray, copies: np.ndarray, blocks: np.ndarray, across: bool, table: int, shape: tuple[int, int], cosine: float):
    """Links and local component of each row that links with another one of this group.

    A row stands for ``copies`` identical vectors, each of which is a link of its own.
    A pair that meets in several tables counts in the first alone. Where the group holds two
    blocks, only pairs ``across`` them count; others do where a block meets itself.
    """
    vectors = unit(vectors)
    near = vectors @ vectors.T >= cosine
    np.fill_diagonal(near, False)
    some = np.flatnonzero(near.any(axis=1))
    near, rows, copies, blocks, codes = near[np.ix_(some, some)], rows[some], copies[some], blocks[some], sign_codes(vectors[some], *shape)[:, :table]
    counts = np.zeros(len(rows), dtype=np.int64)
    for start in range(0, len(rows), 128):
        part = slice(start, start + 128)
        met = (codes[part, None] == codes[None]).any(axis=2)
        due = near[part] & ~met
        if across:
            due &= blocks[part, None] != blocks[None]
        counts[part] = due @ copies
    labels, before = rows.copy(), None
    while before is None or (labels != before).any():
        before = labels
        labels = np.minimum(labels, np.where(near, labels[None], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
    return rows, counts, labels


def _compare(shape: tuple[int, int], cosine: float, kind: str):
    """Streams over rows sorted by group and compares each group once it is whole."""

    def groups(batches):
        held, name = [], None
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in ("table", "size", "code", "low", "high")], axis=1)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for start, end in zip(edges, edges[1:]):
                if start < end:
                    if name is not None and tuple(keys[start]) != name:
                        yield name, held
                        held = []
                    name = tuple(keys[start])
                    held.append(batch.slice(start, end - start))
        if held:
            yield name, held

    def compare(batches):
        for (table, _, _, low, high), parts in groups(batches):
            whole = pa.Table.from_batches(parts)
            vectors = np.frombuffer(b"".join(whole.column("vector").to_pylist()), dtype=kind).reshape(len(whole), -1)
            rows, copies, blocks = (whole.column(c).to_numpy() for c in ("row", "copies", "block"))
            found = _compare_block(rows, vectors.astype(np.float64), copies, blocks, low != high, table, shape, cosine)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["row", "links", "root"])

    return compare


def embedding_groups(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.999) -> DataFrame:
    """Links between vectors of at least ``cosine``, and the groups that they form.

    ``vectors`` has vec_id and embedding. Returns for each row vec_id, n_links (other rows
    linked directly), component_id (the smallest vec_id reachable) and kept (vec_id =
    component_id). A vector links with nothing if it is null, empty, all zeros or holds a
    null or non-finite component, and so does a row with a null vec_id, which is kept.
    Vectors of different lengths never link. Rows that repeat a vec_id are vectors of their own.

    Identical vectors become one class with a count first, so very many copies cost no
    comparisons. Vectors on the same side of all random planes of a table share a bucket. Buckets are
    compared exactly, in double precision. ``recall`` is the chance that two vectors right
    at the threshold share a bucket in some table; closer ones do so almost surely. A
    large bucket is cut into blocks, and each two blocks are compared by a group of their
    own, so no task holds a whole bucket. Tasks give counts and local groups, not pairs.
    """
    element = vectors.schema["embedding"].dataType.elementType.simpleString()
    kind = "<f4" if element == "float" else "<f8"
    id_kind = vectors.schema["vec_id"].dataType.simpleString()

    def encode(batches):
        for batch in batches:
            lists, ids = batch.column("embedding").to_pylist(), batch.column("vec_id")
            packed = [np.array(v, dtype=kind).tobytes() if i.is_valid and _usable(v) else None for i, v in zip(ids, lists)]
            digests = [None if p is None else xxhash.xxh3_128_digest(p) for p in packed]
            yield pa.RecordBatch.from_arrays([ids, pa.array(digests, pa.binary()), pa.array(packed, pa.binary())], ["vec_id", "digest", "vector"])

    encoded = checkpointed(vectors.select("vec_id", "embedding").mapInArrow(encode, f"vec_id {id_kind}, digest binary, vector binary"))
    classes = checkpointed(
        encoded.where("digest is not null")
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_vec"), F.first("vector").alias("vector"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    shape = tables, _ = tables_for(classes.count(), cosine, recall)

    def hashed(batches):
        for batch in batches:
            for row, data in zip(batch.column("row").to_pylist(), batch.column("vector").to_pylist()):
                vector = unit(np.frombuffer(data, dtype=kind).astype(np.float64)[None])
                codes = sign_codes(vector, *shape)[0]
                columns = [np.full(tables, row), np.arange(tables), np.full(tables, vector.shape[1]), codes]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "table", "size", "code"])

    codes = checkpointed(classes.select("row", "vector").mapInArrow(hashed, "row long, table long, size long, code long"))
    bucket = ["table", "size", "code"]
    blocks = codes.groupBy(*bucket).agg(F.count("*").alias("members")).where("members > 1")
    blocks = blocks.select(*bucket, F.ceil(F.col("members") / BLOCK_ROWS).alias("blocks"))
    dealt = (
        codes.join(blocks, bucket)
        .withColumn("block", F.pmod(F.xxhash64("row"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("row", *bucket, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .join(classes.select("row", "vector", "copies"), "row")
    )
    group = [*bucket, "low", "high"]
    found = checkpointed(
        dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(_compare(shape, cosine, kind), "row long, links long, root long")
    )
    groups = connected_components(found.select(F.col("row").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "row")
    links = found.groupBy("row").agg(F.sum("links").alias("others"))
    member = (
        classes.drop("vector")
        .join(links, "row", "left")
        .join(groups, "row", "left")
        .select("digest", "first_vec", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "row").alias("component"))
    )
    smallest = member.groupBy("component").agg(F.min("first_vec").alias("component_id"))
    named = member.join(smallest, "component").select("digest", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return encoded.select("vec_id", "digest").join(named, "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
