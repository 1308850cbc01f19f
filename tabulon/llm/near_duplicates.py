"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.common import checkpointed, sliced
from tabulon.llm.components import connected_components
from tabulon.llm.shingles import mixed, shingle_set
from tabulon.operators.joins import broadcast_if_small

BANDS, ROWS = 21, 3
BINS = BANDS * ROWS
BIN_STARTS = np.array([i * (1 << 64) // BINS for i in range(BINS)], dtype=np.uint64)
GROUP_MEMBERS = 200
GROUP_SHINGLES = 1 << 20
COLUMNS = 1024
# So many documents to compare are listed in at most 60 MB, which every executor can hold.
MOST_LISTED = 1_000_000


@lru_cache(1)
def _donors(tries: int = 2048) -> np.ndarray:
    """For each bin the order in which it asks other bins for a value when it is empty."""
    return np.random.default_rng(5).integers(0, BINS, size=(tries, BINS))


def signature(shingles: np.ndarray) -> np.ndarray:
    """One hash value for each bin, from one permutation of the sorted ``shingles``.

    The hash range is cut into bins, and a bin's value is the smallest hash in it. An
    empty bin copies the first filled bin in its own fixed random order, so two sets
    agree in any bin with a probability equal to their similarity.
    """
    at = np.searchsorted(shingles, BIN_STARTS)
    ends = np.append(at[1:], len(shingles))
    filled = at < ends
    values = shingles[np.minimum(at, len(shingles) - 1)]
    if not filled.all():
        for donors in (_donors()[:64], _donors()):
            usable = filled[donors]
            if usable.any(axis=0).all():
                break
        donor = np.where(usable.any(axis=0), donors[usable.argmax(axis=0), np.arange(BINS)], filled.argmax())
        values = np.where(filled, values, values[donor])
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """A key for each band of bins, then one for each two neighbouring bands together.

    The second half parts a crowded bucket, such as that of a passage which many
    documents share, into small ones where true neighbours meet.
    """
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in values.reshape(BANDS, ROWS).T:
        keys = mixed(keys + row)
    return np.concatenate([keys, mixed(keys * np.uint64(3) + np.roll(keys, 1))])


def set_digest(shingles: np.ndarray) -> bytes | None:
    """A 128-bit digest that tells different sets apart; None for the empty set."""
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def _sketches(batches):
    for batch in sliced(batches):
        sets = [shingle_set(text.as_py()) for text in batch.column("text")]
        keys = [band_keys(signature(s)).view(np.int64) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(map(set_digest, sets), pa.binary()),
                pa.array(keys, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "digest", "keys"],
        )


def _texts_of_classes(batches):
    """Leaves out the texts that share a class's doc_id but not its set."""
    for batch in sliced(batches):
        same = [set_digest(shingle_set(t.as_py())) == d.as_py() for t, d in zip(batch.column("text"), batch.column("digest"))]
        yield batch.select(["node", "text"]).filter(pa.array(same, pa.bool_()))


def _weight() -> Column:
    """The share of a task's bounded group that a member of this size takes up."""
    return F.greatest(F.lit(1 / GROUP_MEMBERS), F.col("size") / GROUP_SHINGLES)


def _confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b, size)`` whose full shingle sets have at least ``percent`` similarity.

    Each group holds one b and some of its partners, bounded in number and in size (that
    of a), so a b with very many or very long partners is spread over tasks.
    """
    parts = pairs.groupBy("b").agg(F.ceil(F.sum(_weight())).alias("parts"))
    members = pairs.join(parts, "b").select(F.col("a").alias("node"), "b", F.pmod(F.xxhash64("a"), "parts").alias("part"))
    hubs = parts.select(F.col("b").alias("node"), "b", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

    def compare(table: pa.Table) -> pa.Table:
        nodes, hub = table.column("node").to_pylist(), table.column("b")[0].as_py()
        sets = [shingle_set(t.as_py()) for t in table.column("text")]
        own, linked = sets[nodes.index(hub)], []
        for node, other in zip(nodes, sets):
            common = np.intersect1d(own, other, assume_unique=True).size
            if node != hub and 100 * common >= percent * (len(own) + len(other) - common):
                linked.append(node)
        return pa.table({"a": pa.array(linked, pa.int64()), "b": pa.array([hub] * len(linked), pa.int64())})

    return members.union(hubs).join(texts, "node").groupBy("b", "part").applyInArrow(compare, "a long, b long")


def _crowded(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members of each bucket that holds several, and the two hubs of each bucket.

    One hub is the member that meets most others over all its buckets, which is the
    original among copies that drifted apart; the other changes from bucket to bucket.
    """
    buckets = classes.select("node", "size", F.posexplode("keys").alias("band", "key"))
    crowded = checkpointed(buckets.join(buckets.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "key"))
    ranked = crowded.join(crowded.groupBy("node").agg(F.sum("members").alias("met")), "node")
    hubs = ranked.groupBy("key").agg(
        F.max(F.struct("met", "node", "size")).alias("central"), F.min(F.struct(F.xxhash64("node", "key"), "node", "size")).alias("other")
    )
    return crowded, checkpointed(hubs.select("key", F.array(*[F.struct(f"{h}.node", f"{h}.size") for h in ("central", "other")]).alias("hubs")))


def _star_candidates(crowded: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a member and a hub to compare, and in how many buckets the two met.

    Pairs whose sizes rule out the similarity are left out.
    """
    low, high = F.least("size", "hub.size"), F.greatest("size", "hub.size")
    return (
        crowded.join(hubs.select("key", F.explode("hubs").alias("hub")), "key")
        .where((F.col("node") != F.col("hub.node")) & (low * 100 >= high * percent))
        .groupBy(F.col("node").alias("a"), F.col("hub.node").alias("b"))
        .agg(F.count("*").alias("shared"), F.first("size").alias("size"))
    )


def _blocks(crowded: DataFrame, hubs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Blocks (block, node, component, left, right) in which members meet that no hub has linked.

    Together they hold every pair of a bucket's members that lie in different groups,
    are no hubs and have sizes that allow the similarity. A bucket is cut into parts of
    bounded size, by levels of size and then by group, and a block is one part or two.
    Neighbouring bands together part the buckets of single bands, so these suffice.
    """
    # Of three members the hubs leave two if both hubs are the same one.
    alone = F.col("hubs")[0]["node"] == F.col("hubs")[1]["node"]
    members = (
        crowded.where((F.col("band") < BANDS) & (F.col("members") > 2))
        .join(hubs, "key")
        .where((F.col("members") > 3) | alone)
        .where(~F.array_contains("hubs.node", F.col("node")))
        .join(groups, "node", "left")
        .select("key", "node", "size", F.coalesce("component", "node").alias("component"))
    )
    weight = _weight()
    whole = members.groupBy("key").agg(F.sum(weight).alias("weight"), F.min("component").alias("least"), F.max("component").alias("most"))
    # Sizes of similar sets lie in the same level or in neighbouring ones.
    level = F.when(F.col("weight") > 1, F.floor(F.log("size") / F.lit(np.log(100 / percent) + 1e-9))).otherwise(0)
    members = checkpointed(members.join(whole.where("least < most"), "key").select("key", "node", "size", "component", level.alias("level")))
    heaps = members.groupBy("key", "level", "component").agg(F.sum(weight).alias("heap"))
    rest = heaps.groupBy("key", "level").agg(F.sum(F.when(F.col("heap") <= 1, F.col("heap"))).alias("rest"))
    part = F.when(F.col("heap") > 1, F.xxhash64("component", F.pmod(F.xxhash64("node"), F.ceil("heap")))).otherwise(
        F.pmod(F.xxhash64("component"), F.ceil("rest"))
    )
    placed = members.join(heaps, ["key", "level", "component"]).join(rest, ["key", "level"])
    placed = checkpointed(placed.select("key", "node", "component", F.struct("level", part.alias("slot")).alias("part")))
    parts = placed.groupBy("key", "part").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    met = (
        parts.alias("a")
        .join(parts.alias("b"), "key")
        .where("a.part <= b.part and b.part.level - a.part.level <= 1 and least(a.least, b.least) < greatest(a.most, b.most)")
        .where("a.part < b.part or a.least < a.most")
        .select("key", F.col("a.part").alias("one"), F.col("b.part").alias("two"))
    )
    sides = met.select("key", "one", "two", F.explode(F.array_distinct(F.array("one", "two"))).alias("part"))
    return sides.join(placed, ["key", "part"]).select(
        F.struct("key", "one", "two").alias("block"),
        "node",
        "component",
        (F.col("part") == F.col("one")).alias("left"),
        (F.col("part") == F.col("two")).alias("right"),
    )


def common_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each set of ``left`` has in common with each set of ``right``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders > 1
    kept = shared[column]
    owner, column = owner[kept], (np.cumsum(shared) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), dtype=np.int64)
    for start in range(0, int(shared.sum()), COLUMNS):
        at = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        held = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        held[owner[at], column[at] - start] = 1
        common += (held[left] @ held[right].T).astype(np.int64)
    return common


def _links_in_blocks(blocks: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) that join the groups within each block, none that closes a circle."""

    def compare(table: pa.Table) -> pa.Table:
        nodes, groups = table.column("node").to_pylist(), table.column("component").to_numpy()
        sets = [shingle_set(t.as_py()) for t in table.column("text")]
        left, right = (np.flatnonzero(table.column(side).to_numpy()) for side in ("left", "right"))
        common, sizes = common_counts(sets, left, right), np.array([len(s) for s in sets])
        similar = 100 * common >= percent * (sizes[left][:, None] + sizes[right] - common)
        links, groups = [], groups.copy()
        for i, j in np.argwhere(similar & (groups[left][:, None] != groups[right])):
            a, b = left[i], right[j]
            if groups[a] != groups[b]:
                links.append((nodes[a], nodes[b]))
                groups[groups == groups[b]] = groups[a]
        return pa.table({end: pa.array([link[k] for link in links], pa.int64()) for k, end in enumerate("ab")})

    return blocks.join(texts, "node").groupBy("block").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The group of near copies that each document belongs to.

    Two documents are linked if their sets of distinct 5-word shingles share at least
    ``percent`` per cent of their union. Returns doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (doc_id = component_id) for each row.

    A null text, or one without a word, has no shingle and links with nothing. Rows that
    repeat a doc_id are each grouped by their own text. A row with a null doc_id links
    with nothing, has a null component_id and is kept.

    Documents with equal sets become one class first. Classes that share a band of the
    signature meet in a bucket, and those similar there end in one group. Each bucket
    first emits a star of candidates, confirmed on the full sets: the best partner of each
    class, then those others that still lie in different groups. Members that are in
    different groups even then are compared with each other in blocks of bounded size.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    sketches = checkpointed(docs.mapInArrow(_sketches, f"doc_id {kind}, n_shingles long, digest binary, keys array<long>"))
    classes = checkpointed(
        sketches.where("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("size"), F.first("keys").alias("keys"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    crowded, hubs = _crowded(classes)
    candidates = checkpointed(_star_candidates(crowded, hubs, percent))

    # Every text that may be compared is fetched once. A short list of them is sent to the
    # texts, so that these are not shuffled.
    wanted = crowded.select("node").distinct().join(classes, "node").select("node", "digest", F.col("first_doc").alias("doc_id"))
    found = docs.join(broadcast_if_small(checkpointed(wanted), MOST_LISTED), "doc_id").select("node", "digest", "text")
    texts = checkpointed(found.mapInArrow(_texts_of_classes, "node long, text string"))
    if texts.count() > texts.select("node").distinct().count():
        texts = checkpointed(texts.dropDuplicates(["node"]))

    best = candidates.groupBy("a").agg(F.max(F.struct("shared", "b")).alias("best"), F.first("size").alias("size"))
    best = best.select("a", "best.b", "size")
    links = checkpointed(_confirm(best, texts, percent))
    groups = connected_components(links)
    side = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
    apart = checkpointed(
        candidates.join(best, ["a", "b"], "left_anti")
        .join(side("a"), "a", "left")
        .join(side("b"), "b", "left")
        .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))
        .select("a", "b", "size")
    )
    groups = connected_components(groups.union(_confirm(apart, texts, percent)))
    blocks = checkpointed(_blocks(crowded, hubs, groups, percent))
    links = _links_in_blocks(blocks, texts, percent)
    groups = connected_components(groups.union(links))

    member = classes.join(groups, "node", "left").select("digest", "first_doc", F.coalesce("component", "node").alias("component"))
    smallest = member.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    found = member.join(smallest, "component").select("digest", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketches.join(found, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def keep_one_of_each_group(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the smallest doc_id stays.

    Of rows that repeat a kept doc_id one stays. Rows with a null doc_id stay.
    """
    kept = near_duplicate_groups(docs, percent).where("kept and doc_id is not null").select("doc_id").distinct()
    one = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one.union(docs.where("doc_id is null"))
