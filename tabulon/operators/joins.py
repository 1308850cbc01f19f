"""Aligning metrics, deriving formulas, conforming to a spine, zipping lists.

Full outer joins of N metrics and left joins from a member spine are both written
as a tagged union followed by one ``groupBy``: one shuffle however many metrics
there are, NULL keys grouping together as a null-safe join would match them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions import round_half_even
from tabulon.operators.reshape import first_by

# Most keys a derived key list may hold to be broadcast to every executor.
MAX_BROADCAST_KEYS = 200_000


def broadcast_if_small(keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """``keys`` marked for broadcast when it holds at most ``max_rows`` rows, else as is.

    Used for key lists derived from large tables (the tables having some
    property), whose size no estimate bounds before they are computed. Counting
    them is one small job over a column-pruned scan; a broadcast then keeps the
    large side of the join from being shuffled. Beyond the bound the join stays
    a shuffle join that AQE can still re-plan.
    """
    n = keys.limit(max_rows + 1).count()
    return F.broadcast(keys) if n <= max_rows else keys


def align_metrics(
    cells: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[tuple[str, Column]],
    order: Sequence[str] = ("loaded_at", "request_seq", "rec_pos"),
) -> DataFrame:
    """Full outer alignment of metrics on ``keys``, one row per key.

    ``metrics`` lists (name, filter); each metric takes the value of the first
    cell by ``order`` with a non-NULL value among the cells its filter selects. A
    key present for only some metrics has NULL for the others.
    """
    any_metric = None
    for _, cond in metrics:
        any_metric = cond if any_metric is None else any_metric | cond
    aggs = [first_by("value", [F.col(o) for o in order], cond, skip_nulls=True).alias(name) for name, cond in metrics]
    return cells.where(any_metric).groupBy(*keys).agg(*aggs)


def derive_metrics(df: DataFrame, formulas: Sequence[tuple[str, object, int | None]]) -> DataFrame:
    """Evaluate formulas in list order; later formulas see earlier rounded results.

    Each formula is (name, Spark SQL text or Column, digits or None). Use
    ``try_divide`` for division so a zero divisor gives NULL.
    """
    out = df
    for name, expr, digits in formulas:
        col = F.expr(expr) if isinstance(expr, str) else expr
        out = out.withColumn(name, round_half_even(col, digits) if digits is not None else col)
    return out


def numbered_spine(codes: DataFrame) -> DataFrame:
    """The distinct codes of a one-column table as a spine: member, and row_order from 1 by code."""
    members = codes.toDF("member").where("member is not null").distinct()
    return members.withColumn("row_order", F.row_number().over(Window.orderBy("member")))


def conform_to_spine(
    cells: DataFrame,
    groups: DataFrame,
    group_keys: Sequence[str],
    member_col: str,
    members: DataFrame,
    periods: Sequence[str],
    order: Sequence = (),
    skip_nulls: bool = False,
    period_col: str = "PRD_DE",
) -> DataFrame:
    """Lay cells onto (group, spine member, period): every listed member appears.

    ``groups`` holds the distinct group keys to lay out; ``members`` has the
    columns member and row_order. Absent members get NULL and unlisted ones are
    dropped. The spine grid is merged with the cells by one aggregation.
    """
    members = broadcast_if_small(members.select("member", "row_order"))
    grid = F.explode(F.array(*[F.lit(p) for p in periods]))
    spine_rows = groups.crossJoin(members).withColumn("period", grid).select(
        *group_keys,
        "member",
        "period",
        "row_order",
        F.lit(None).cast("double").alias("value"),
        F.lit(True).alias("is_spine"),
        *[F.lit(None).alias(f"_o{i}") for i in range(len(order))],
    )
    listed = cells.where(F.col(period_col).isin(*periods)).join(
        members.select(F.col("member").alias(member_col)), member_col, "left_semi"
    )
    data_rows = listed.select(
        *group_keys,
        F.col(member_col).alias("member"),
        F.col(period_col).alias("period"),
        F.lit(None).cast("int").alias("row_order"),
        F.col("value"),
        F.lit(False).alias("is_spine"),
        *[(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)],
    )
    both = spine_rows.unionByName(data_rows)
    agg = both.groupBy(*group_keys, "member", "period").agg(
        F.max("is_spine").alias("is_spine"),
        F.max("row_order").alias("row_order"),
        first_by(
            "value",
            [F.col(f"_o{i}") for i in range(len(order))] or [F.lit(0)],
            ~F.col("is_spine"),
            skip_nulls,
        ).alias("value"),
    )
    return agg.where(F.col("is_spine")).drop("is_spine")


def zip_lists(left: DataFrame, right: DataFrame, scope: Sequence[str], left_col: str, right_col: str) -> DataFrame:
    """Place two ordered lists side by side by position within ``scope``.

    Each side is numbered by ascending value; a full join on (scope, pos) pads
    the shorter one with NULLs.
    """
    lw = Window.partitionBy(*scope).orderBy(left_col)
    rw = Window.partitionBy(*scope).orderBy(right_col)
    l = left.withColumn("pos", F.row_number().over(lw).cast("int"))
    r = right.withColumn("pos", F.row_number().over(rw).cast("int"))
    return l.join(r, [*scope, "pos"], "full")
