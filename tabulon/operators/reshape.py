"""Pivots, unpivots and the cell-picking helpers reports are built on.

A pivot is written as one ``groupBy(...).agg(...)`` with a conditional aggregate per
output column. With the columns known up front this plans a single shuffle (Spark's
``pivot`` without values plans an extra job to find them) and the number of
shuffles does not grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Classification codes that denote the "all members" row of a dimension.
TOTAL_CODES = ("0", "00", "000")
NATIONAL = "00"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def nulls_last_key(*cols) -> list[Column]:
    """Sort fields giving ascending order with NULLs last, for struct comparisons."""
    out = []
    for c in cols:
        c = _c(c)
        out.extend([c.isNull(), c])
    return out


def first_by(value, order: Sequence, where: Column | None = None, skip_nulls: bool = True) -> Column:
    """Aggregate: the value of the first row by ``order`` among rows matching ``where``.

    With ``skip_nulls`` the first row with a non-NULL value wins (NULL if none);
    otherwise the first row wins even when its value is NULL.
    """
    v = _c(value)
    fields = [_c(o).alias(f"o{i}") for i, o in enumerate(order)] + [v.alias("v")]
    cond = where
    if skip_nulls:
        cond = v.isNotNull() if cond is None else (cond & v.isNotNull())
    s = F.struct(*fields)
    return F.min(s if cond is None else F.when(cond, s))["v"]


def is_total_or_null(c) -> Column:
    c = _c(c)
    return c.isNull() | c.isin(*TOTAL_CODES)


def area_cells(cells: DataFrame) -> DataFrame:
    """Cells that describe a whole area: C2 and C3 NULL or a total code."""
    return cells.where(is_total_or_null("C2") & is_total_or_null("C3"))


def year_columns(years: Iterable[int], prefix: str = "y") -> list[str]:
    return [f"{prefix}{y}" for y in years]


def pivot_years(
    cells: DataFrame,
    index: Sequence[str],
    years: Iterable[int],
    order: Sequence = (),
    skip_nulls: bool = True,
    prefix: str = "y",
    value: str = "value",
    period: str = "PRD_DE",
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``index`` with a column per year holding the first value by ``order``."""
    aggs = [
        first_by(value, list(order) or [F.lit(0)], F.col(period) == str(y), skip_nulls).alias(f"{prefix}{y}")
        for y in years
    ]
    return cells.groupBy(*index).agg(*aggs, *extra_aggs)


def drop_all_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows whose listed columns are all NULL."""
    return df.where(F.coalesce(*[F.col(c) for c in cols]).isNotNull()) if cols else df


def pivot(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    values: Sequence[tuple[str, str]],
    value: str = "value",
    order: Sequence = (),
    skip_nulls: bool = True,
    drop_empty_rows: bool = True,
) -> DataFrame:
    """Long to wide: ``values`` lists (member, output column name) pairs.

    Each cell is the first value by ``order`` (first non-NULL with ``skip_nulls``).
    NULL index keys are dropped, and so are rows with every cell NULL.
    """
    aggs = [
        first_by(value, list(order) or [F.lit(0)], F.col(column) == member, skip_nulls).alias(name)
        for member, name in values
    ]
    out = df.where(_all_not_null(index)).groupBy(*index).agg(*aggs)
    return drop_all_null(out, [n for _, n in values]) if drop_empty_rows else out


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def pivot_multi(
    df: DataFrame,
    index: Sequence[str],
    levels: Sequence[str],
    combos: Sequence[tuple[Sequence[str], str]],
    value: str = "value",
    order: Sequence = (),
    skip_nulls: bool = True,
) -> DataFrame:
    """Pivot on several column levels; ``combos`` pairs member tuples with names."""
    aggs = []
    for members, name in combos:
        cond = None
        for lvl, m in zip(levels, members):
            e = F.col(lvl) == m
            cond = e if cond is None else cond & e
        aggs.append(first_by(value, list(order) or [F.lit(0)], cond, skip_nulls).alias(name))
    out = df.where(_all_not_null(index)).groupBy(*index).agg(*aggs)
    return drop_all_null(out, [n for _, n in combos])


def unpivot_metrics(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[tuple[str, str]],
    metric_col: str = "metric",
    value_col: str = "value",
    order_col: str = "metric_order",
) -> DataFrame:
    """Wide metric columns to long rows (keys, order, label, value), NULLs kept.

    ``metrics`` pairs each column with its display label, in output order.
    """
    entries = [
        F.struct(F.lit(i + 1).alias(order_col), F.lit(label).alias(metric_col), F.col(c).cast("double").alias(value_col))
        for i, (c, label) in enumerate(metrics)
    ]
    return df.select(*keys, F.explode(F.array(*entries)).alias("m")).select(
        *keys, F.col("m")[order_col].alias(order_col), F.col("m")[metric_col].alias(metric_col),
        F.col("m")[value_col].alias(value_col),
    )


def sum_pivot(
    df: DataFrame,
    index: Sequence[str],
    years: Iterable[int],
    prefix: str = "y",
    value: str = "value",
    period: str = "PRD_DE",
) -> DataFrame:
    """Sum per index and year with NULL as 0, years as columns.

    A year with no rows is NULL; a year whose rows are all NULL is 0.
    """
    aggs = []
    for y in years:
        hit = F.col(period) == str(y)
        aggs.append(
            F.when(F.max(hit.cast("int")) == 1, F.sum(F.when(hit, F.coalesce(F.col(value), F.lit(0.0))))).alias(
                f"{prefix}{y}"
            )
        )
    out = df.groupBy(*index).agg(*aggs)
    return drop_all_null(out, [f"{prefix}{y}" for y in years])
