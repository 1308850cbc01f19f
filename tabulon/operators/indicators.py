"""Indicator operators: growth, change, shares of a stored total, ratios and stages.

Totals are stored rows (code '00' or a total member), never recomputed by summing:
a share divides by the looked-up total row of the same group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions import cagr_pct, pct_change, round_half_even, safe_ratio
from tabulon.operators.reshape import first_by

# Risk stages for a ratio, as (upper bound, label): below 0.2 high risk, below 0.5
# entering risk, below 1.0 caution, below 1.5 normal, otherwise low risk.
RISK_STAGES = ((0.2, "고위험"), (0.5, "위험진입"), (1.0, "주의단계"), (1.5, "보통"))
RISK_TOP = "저위험"


def cagr(start, end, years, digits: int = 1) -> Column:
    """Compound annual growth in percent, rounded; NULL unless both ends are > 0."""
    return round_half_even(cagr_pct(start, end, years), digits)


def annual_change(start, end, years, digits: int = 2) -> Column:
    """Average change per year, rounded; works on negative series."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return round_half_even((e - s) / F.lit(float(max(years, 1))), digits)


def difference(start, end, digits: int = 1) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return round_half_even(e - s, digits)


def percent_change(start, end, digits: int = 1) -> Column:
    """(end / start - 1) * 100, rounded; NULL when start is 0 or NULL."""
    return round_half_even(pct_change(start, end), digits)


def relative_change(start, end, digits: int = 1) -> Column:
    """(end - start) / start * 100, rounded; NULL when start is 0 or NULL.

    The same quantity as ``percent_change`` computed in another order, which can
    round differently on a tie; reports that state this form use it.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return round_half_even(safe_ratio(e - s, s) * 100.0, digits)


def share_pct(value, total, digits: int = 1) -> Column:
    """100 * value / total, rounded; NULL on a missing or zero total."""
    v = F.col(value) if isinstance(value, str) else value
    return round_half_even(safe_ratio(v * 100.0, total), digits)


def ratio_per_100(a, b, digits: int = 1) -> Column:
    """100 * a / b (for example males per 100 females); NULL on a missing or zero b."""
    return share_pct(a, b, digits)


def classify_bands(ratio, bounds: Sequence[tuple[float, str]] = RISK_STAGES, top: str = RISK_TOP) -> Column:
    """Stage label of an unrounded ratio by ascending upper bounds; NULL stays NULL."""
    r = F.col(ratio) if isinstance(ratio, str) else ratio
    expr = F.when(r.isNull(), F.lit(None).cast("string"))
    for bound, label in bounds:
        expr = expr.when(r < bound, F.lit(label))
    return expr.otherwise(F.lit(top))


def series_endpoints(cells: DataFrame, key: Sequence[str], start: str, end: str) -> DataFrame:
    """Per series: s and e, the values at two period labels (one aggregation)."""
    return cells.groupBy(*key).agg(
        first_by("value", [F.lit(0)], F.col("PRD_DE") == start, skip_nulls=False).alias("s"),
        first_by("value", [F.lit(0)], F.col("PRD_DE") == end, skip_nulls=False).alias("e"),
    )


def with_total(
    df: DataFrame,
    group: Sequence[str],
    member_col: str,
    total_member: str,
    value_col: str,
    out: str = "total",
) -> DataFrame:
    """Attach the value of the group's stored total row to every row of the group.

    A window over the group avoids a join; the group is one item of one table, so
    its size is bounded by the number of members, not by the data volume.
    """
    w = Window.partitionBy(*group)
    return df.withColumn(out, F.max(F.when(F.col(member_col) == total_member, F.col(value_col))).over(w))


def share_of_total(
    cells: DataFrame,
    group: Sequence[str] = ("TBL_ID", "ITM_ID", "C2", "C3", "PRD_DE"),
    member_col: str = "C1",
    total_member: str = "00",
    digits: int = 1,
) -> DataFrame:
    """Each member's value as a percentage of the stored total row of its group.

    The total row itself is left out of the result. The total is looked up with a
    window over the group (one shuffle, no join); a group holds one row per
    member, so its size is bounded by the number of members.
    """
    w = with_total(cells, group, member_col, total_member, "value")
    members = w.where((F.col(member_col) != total_member) | F.col(member_col).isNull())
    return members.withColumn(
        "share", F.when(F.col("value").isNotNull(), share_pct("value", "total", digits))
    )


def ratio_of_sums(
    cells: DataFrame,
    group: Sequence[str],
    numerator: Column,
    denominator: Column,
) -> DataFrame:
    """Per group: sum of a numerator slice over sum of a denominator slice, one pass.

    NULL values count as 0; a side with no cell gives a NULL sum; the ratio is NULL
    when a side is missing or the denominator is 0. Groups appear when either
    slice has a cell.
    """
    v0 = F.coalesce(F.col("value"), F.lit(0.0))
    agg = cells.where(numerator | denominator).groupBy(*group).agg(
        F.sum(F.when(numerator, v0)).alias("num"),
        F.sum(F.when(denominator, v0)).alias("den"),
    )
    return agg.withColumn("ratio", safe_ratio("num", "den"))


def competition_rank(value: str, partition: Sequence[str], eligible: Column) -> Column:
    """Descending competition rank (1, 2, 2, 4) among eligible rows; others get NULL."""
    ok = eligible & F.col(value).isNotNull()
    w = Window.partitionBy(*partition, ok).orderBy(F.col(value).desc())
    return F.when(ok, F.rank().over(w)).cast("int")
