"""Mixing sources to temperature-scaled weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.common import checkpointed
from tabulon.operators.joins import broadcast_if_small

BLOCKS = 4096
# Bisection halves the range of exponents so often for each job, and runs so many jobs.
HALVINGS, JOBS = 5, 6
# Text read up to four times teaches a language model nearly as much as new text.
MAX_REPEATS = 4.0


def token_count(text: Column) -> Column:
    """Tokens of a text, estimated as one for each four UTF-8 bytes, and one at least."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("long")


def _middles(low: float, high: float, halvings: int) -> list[float]:
    """Every value that bisection of a range may try in so many halvings."""
    middle = (low + high) / 2
    return [middle, *_middles(low, middle, halvings - 1), *_middles(middle, high, halvings - 1)] if halvings else []


def temperature_weights(
    sources: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None
) -> DataFrame:
    """``sources(source, tokens)`` with weight and repeats.

    Weights are token shares raised to an exponent between 0 (all sources alike) and 1
    (as they are), then normalised. Bisection finds the flattest mixture in which no
    source repeats more than ``max_repeats`` times and whose entropy, in nats, is not
    above ``target_entropy``. The source that gains least appears once, so none loses text.
    A job weighs all exponents that the next halvings may try. They are data, not part of the
    query's code, so Spark compiles it once.
    """
    total = sources.agg(F.sum("tokens")).first()[0] or 1
    share = F.col("tokens") / F.lit(float(total))
    too_flat, high = 0.0, 1.0
    raised = F.pow(share, F.col("middle"))
    for _ in range(JOBS):
        tried = sources.select("tokens", F.explode(F.lit(_middles(too_flat, high, HALVINGS))).alias("middle"))
        mixtures = tried.groupBy("middle").agg(
            F.max(raised / share) / F.min(raised / share),
            F.log(F.sum(raised)) - F.sum(raised * F.log(raised)) / F.sum(raised),
        )
        found = {middle: figures for middle, *figures in mixtures.collect()}
        for _ in range(HALVINGS):
            middle = (too_flat + high) / 2
            repeats, entropy = found.get(middle, (None, None))
            if repeats and (repeats > max_repeats or target_entropy is not None and entropy > target_entropy):
                too_flat = middle
            else:
                high = middle
    raised = F.pow(share, F.lit(high))
    norm, least = sources.agg(F.sum(raised), F.min(raised / share)).first()
    return sources.withColumns({"weight": raised / F.lit(norm), "repeats": F.greatest(F.lit(1.0), raised / share / F.lit(least))})


def _cut_block(blocks: DataFrame) -> DataFrame:
    """The block of each source in which its budget runs out, and the budget left for it."""
    order = Window.partitionBy("source").orderBy("block")
    before = F.sum("tokens").over(order) - F.col("tokens")
    spent = blocks.withColumn("before", before).where("before <= budget")
    return spent.groupBy("source").agg(
        F.max("block").alias("cut"), F.max_by(F.col("budget") - F.col("before"), "block").alias("budget")
    )


def mix_sources(docs: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None) -> DataFrame:
    """``docs`` with rows repeated so that sources reach their temperature weights.

    Adds the columns mix_tokens, mix_weight (the source's), mix_copy (from 0) and
    mix_position; columns of ``docs`` with these names give way to them. Every row appears at least once. A null source is a source of its own,
    a null or empty text counts one token, and rows that repeat a doc_id are repeated
    alike.

    Each source's rows stand in a fixed random permutation of blocks. It is repeated in
    whole as often as the weight asks for, and once more up to the position where the
    token budget is spent: first to a block, then within it to one of as many smaller
    blocks. Both are found on token sums of blocks, so no source is gathered or sorted,
    and texts are not shuffled. Sorting by (mix_copy, mix_position) gives the permuted order.
    """
    docs = docs.drop("mix_tokens", "mix_weight", "mix_copy", "mix_position")
    position = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(BLOCKS * BLOCKS))
    tokens = token_count(F.col("text"))
    placed = docs.select("source", tokens.alias("tokens"), position.alias("position"))
    fine = checkpointed(placed.groupBy("source", "position").agg(F.sum("tokens").alias("tokens")))
    block, within = F.floor(F.col("position") / BLOCKS), F.col("position") % BLOCKS
    blocks = checkpointed(fine.groupBy("source", block.alias("block")).agg(F.sum("tokens").alias("tokens")))
    weights = checkpointed(
        temperature_weights(checkpointed(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))), max_repeats, target_entropy)
    )
    budget = F.col("tokens") * (F.col("repeats") - F.floor("repeats"))
    same = lambda other: F.col("a.source").eqNullSafe(F.col(f"{other}.source"))
    budgets = weights.select("source", budget.alias("budget"))
    first = _cut_block(blocks.alias("a").join(budgets.alias("b"), same("b")).select("a.*", "budget"))
    inner = fine.withColumns({"of": block, "block": within}).alias("a").join(first.alias("b"), same("b") & (F.col("of") == F.col("cut")))
    second = _cut_block(inner.select("a.source", "block", "tokens", "budget"))
    cuts = (
        weights.alias("a")
        .join(first.alias("b"), same("b"), "left")
        .join(second.alias("c"), same("c"), "left")
        .select("a.source", "weight", F.floor("repeats").alias("whole"), (F.col("b.cut") * BLOCKS + F.col("c.cut")).alias("cut"))
    )
    cuts = broadcast_if_small(checkpointed(cuts))
    copies = F.col("b.whole") + F.coalesce(position < F.col("b.cut"), F.lit(False)).cast("long")
    return (
        docs.alias("a")
        .join(cuts.alias("b"), same("b"))
        .select(
            "a.*",
            tokens.alias("mix_tokens"),
            F.col("b.weight").alias("mix_weight"),
            position.alias("mix_position"),
            F.explode(F.sequence(F.lit(0), copies - 1)).alias("mix_copy"),
        )
    )
