"""Report plans: wide indicator reports over current cells.

Each report is one cell aggregation (a conditional aggregate per output cell)
followed by windows over small per-item or per-table groups for shares and ranks.
Column names are ASCII; the report's display headers can be attached as column
metadata by the writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions import is_five_year_band, round_half_even
from tabulon.operators import dimensions, joins, periods, sets
from tabulon.operators import indicators as ind
from tabulon.operators.reshape import drop_all_null, first_by, nulls_last_key, pivot_years, year_columns
from tabulon.plans.common import (
    AREA_SETS, BOTH, FEMALE, MALE, NATIONAL, REPORT_YEARS, area_values, cells, cells_of_tables,
)
from tabulon.plans.metrics import (
    age_ratio_cells, ageing_ratios, area_spine, derive_metrics, pivot_periods,
)
from tabulon.sources import tables

PERSON_UNIT = "(명)"


def _n_years(years: Sequence[int]) -> int:
    return max(years[-1] - years[0], 1)


def _item_rank(v: DataFrame) -> DataFrame:
    """Position of each item within its table by ascending ITM_ID."""
    items = v.select("TBL_ID", "ITM_ID").distinct()
    return items.withColumn("item_rank", F.dense_rank().over(Window.partitionBy("TBL_ID").orderBy("ITM_ID")))


def metric_summary(spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Per item and area: yearly values, share of the national row, annual change, growth."""
    v = area_values(cells(spark, data_dir))
    wide = pivot_years(
        v, ["TBL_ID", "ITM_ID", "C1"], years, extra_aggs=[F.max(F.col("ITM_NM").contains(PERSON_UNIT)).alias("person")]
    )
    ycols = year_columns(years)
    wide = drop_all_null(wide, ycols)
    last, first = ycols[-1], ycols[0]
    w = Window.partitionBy("TBL_ID", "ITM_ID")
    wide = ind.with_total(wide, ["TBL_ID", "ITM_ID"], "C1", NATIONAL, last)
    wide = wide.withColumn("person", F.max(F.coalesce("person", F.lit(False))).over(w))
    share = F.when(F.col("person"), ind.share_pct(last, "total"))
    order = Window.partitionBy("TBL_ID", "ITM_ID").orderBy((F.col("C1") != NATIONAL), F.col("C1"))
    n = _n_years(years)
    return wide.select(
        "TBL_ID", "ITM_ID", "C1",
        F.row_number().over(order).cast("int").alias("row_order"),
        *ycols,
        share.alias("share"),
        ind.annual_change(first, last, n).alias("annual_change"),
        ind.cagr(first, last, n).alias("cagr"),
    )


def metric_block_summary(spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Per category row of each table: yearly values and growth of every item."""
    c = cells_of_tables(spark, data_dir, "has_c2")
    spine = c.where(F.col("C2").isNotNull()).select("TBL_ID", "C2").distinct().withColumn(
        "row_order", F.row_number().over(Window.partitionBy("TBL_ID").orderBy("C2")).cast("int")
    )
    nat = c.where((F.col("C1") == NATIONAL) & F.col("C3").isNull())
    items = nat.select("TBL_ID", "ITM_ID").distinct()
    grid = spine.join(items, "TBL_ID").select(
        "TBL_ID", "C2", "ITM_ID", "row_order", F.lit(None).cast("string").alias("PRD_DE"),
        F.lit(None).cast("double").alias("value"), F.lit(True).alias("is_spine"),
    )
    data = nat.select(
        "TBL_ID", "C2", "ITM_ID", F.lit(None).cast("int").alias("row_order"), "PRD_DE", "value",
        F.lit(False).alias("is_spine"),
    )
    wide = pivot_years(
        grid.unionByName(data), ["TBL_ID", "C2", "ITM_ID"], years,
        extra_aggs=[F.max("is_spine").alias("is_spine"), F.max("row_order").alias("row_order")],
    ).where(F.col("is_spine"))
    ycols = year_columns(years)
    return wide.select(
        "TBL_ID", "C2", "ITM_ID", "row_order", *ycols, ind.cagr(ycols[0], ycols[-1], _n_years(years)).alias("cagr")
    )


SEX_SPLIT = ("has_both", "has_male", "has_female")


def region_names(c: DataFrame) -> list[tuple[str, str]]:
    """Code and last-loaded name of the nation and each province; their codes have two characters."""
    named = c.where((F.length("C1") == 2) & F.col("C1_NM").isNotNull())
    last = F.max_by("C1_NM", F.struct("loaded_at", "request_seq", "rec_pos")).alias("name")
    return [tuple(r) for r in named.groupBy("C1").agg(last).orderBy("C1").collect()]


def year_gender_mix(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS, detail_year: int = 2024,
    regions: Sequence[tuple[str, str]] | None = None,
) -> DataFrame:
    """One wide row per item: for each region, yearly totals, then male and female values of one year.

    Columns are named by region code and period, such as ``r11_t2024`` or ``r11_m2024``. Their
    two header lines, region name and period, are column metadata and stay with written
    Parquet files. Regions are (code, name) pairs, by default the nation and all provinces.
    Among cells of one place the first by C2 counts, NULL included. Items without a value in
    any region have no row.
    """
    c = cells_of_tables(spark, data_dir, *SEX_SPLIT, frequency="Y").where(F.col("C3").isNull())
    regions = list(regions) if regions is not None else region_names(c)
    wanted = [(f"t{y}", BOTH, y, str(y)) for y in years]
    wanted += [(f"{p}{detail_year}", sex, detail_year, f"{detail_year} {sex}") for p, sex in (("m", MALE), ("f", FEMALE))]
    at = lambda sex, year: (F.col("C2_NM") == sex) & (F.col("PRD_DE") == str(year))
    values = [first_by("value", nulls_last_key("C2"), at(sex, year), False).alias(name) for name, sex, year, _ in wanted]
    areas = c.where(F.col("C1").isin([code for code, _ in regions])).groupBy("TBL_ID", "ITM_ID", "C1").agg(
        F.max("ITM_NM").alias("ITM_NM"), *values
    )
    names = [name for name, *_ in wanted]
    by_region = F.map_from_entries(F.collect_list(F.struct("C1", F.struct(*names)))).alias("regions")
    items = drop_all_null(areas, names).groupBy("TBL_ID", "ITM_ID").agg(F.max("ITM_NM").alias("ITM_NM"), by_region)
    columns = [
        F.try_element_at("regions", F.lit(code))[name].alias(f"r{code}_{name}", metadata={"header": [region, period]})
        for code, region in regions
        for name, _, _, period in wanted
    ]
    return items.select("TBL_ID", "ITM_ID", "ITM_NM", *columns)


def _profile_cells(spark, data_dir) -> DataFrame:
    return cells_of_tables(spark, data_dir, *SEX_SPLIT).where((F.col("C1") == NATIONAL) & F.col("C3").isNull())


def latest_profile_summary(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """For one year, per item: total, share of the table's first item, male, female, sex ratio.

    If the first item has no value in that year, there is no share.
    """
    c = _profile_cells(spark, data_dir).where(F.col("PRD_DE") == str(year))
    order = nulls_last_key("C2")
    g = c.groupBy("TBL_ID", "first_item", "ITM_ID").agg(
        first_by("value", order, F.col("C2_NM") == BOTH, False).alias("total"),
        first_by("value", order, F.col("C2_NM") == MALE, False).alias("male"),
        first_by("value", order, F.col("C2_NM") == FEMALE, False).alias("female"),
    )
    base = F.max(F.when(F.col("ITM_ID") == F.col("first_item"), F.col("total"))).over(Window.partitionBy("TBL_ID"))
    return g.select(
        "TBL_ID", "ITM_ID", "total", ind.share_pct("total", base).alias("share"), "male", "female",
        ind.ratio_per_100("male", "female").alias("ratio"),
    )


def timeseries_profile_summary(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Per item: yearly totals, last-year sex ratio and growth."""
    c = _profile_cells(spark, data_dir)
    order = nulls_last_key("C2")
    last = str(years[-1])
    aggs = [first_by("value", order, (F.col("C2_NM") == BOTH) & (F.col("PRD_DE") == str(y)), False).alias(f"y{y}") for y in years]
    aggs += [
        first_by("value", order, (F.col("C2_NM") == MALE) & (F.col("PRD_DE") == last), False).alias("_m"),
        first_by("value", order, (F.col("C2_NM") == FEMALE) & (F.col("PRD_DE") == last), False).alias("_f"),
    ]
    g = c.groupBy("TBL_ID", "ITM_ID").agg(*aggs)
    ycols = year_columns(years)
    return g.select(
        "TBL_ID", "ITM_ID", *ycols, ind.ratio_per_100("_m", "_f").alias("ratio"),
        ind.cagr(ycols[0], ycols[-1], _n_years(years)).alias("cagr"),
    )


def latest_rank(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """For one year: per area, the table's first two items and a rank on the first."""
    v = area_values(cells(spark, data_dir))
    ranks = _item_rank(v)
    two = ranks.groupBy("TBL_ID").agg(F.max("item_rank").alias("n_items")).where(F.col("n_items") >= 2)
    r = v.where(F.col("PRD_DE") == str(year)).join(ranks.where(F.col("item_rank") <= 2), ["TBL_ID", "ITM_ID"])
    r = r.join(two.select("TBL_ID"), "TBL_ID", "left_semi")
    g = r.groupBy("TBL_ID", "C1").agg(
        first_by("value", [F.lit(0)], F.col("item_rank") == 1, False).alias("item1"),
        first_by("value", [F.lit(0)], F.col("item_rank") == 2, False).alias("item2"),
    )
    return g.withColumn("rank", ind.competition_rank("item1", ["TBL_ID"], F.col("C1") != NATIONAL))


def rank_timeseries(spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Per area: yearly values, rank in the last year and growth."""
    v = area_values(cells(spark, data_dir))
    ycols = year_columns(years)
    wide = drop_all_null(pivot_years(v, ["TBL_ID", "ITM_ID", "C1"], years), ycols)
    rank = ind.competition_rank(ycols[-1], ["TBL_ID", "ITM_ID"], F.col("C1") != NATIONAL)
    return wide.select(
        "TBL_ID", "ITM_ID", "C1", *ycols, rank.alias("rank"), ind.cagr(ycols[0], ycols[-1], _n_years(years)).alias("cagr")
    )


def top_growth_areas(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per table and item, the areas with the k highest growth rates (ties kept)."""
    r = rank_timeseries(spark, data_dir).where((F.col("C1") != NATIONAL) & F.col("cagr").isNotNull())
    w = Window.partitionBy("TBL_ID", "ITM_ID").orderBy(F.col("cagr").desc())
    return r.withColumn("pos", F.rank().over(w).cast("int")).where(F.col("pos") <= k).select(
        "TBL_ID", "ITM_ID", "C1", "cagr", "pos"
    )


def ratio_timeseries(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS, set_ids: Sequence[str] = AREA_SETS
) -> DataFrame:
    """Per area: yearly ageing ratio, growth and risk stage, plus mean subtotal rows.

    Area rows take growth and stage from unrounded ratios; subtotal rows from
    their rounded means.
    """
    r = ageing_ratios(age_ratio_cells(spark, data_dir)).where(F.col("PRD_DE").isin(*[str(y) for y in years]))
    n = _n_years(years)
    raw = r.groupBy("TBL_ID", "C1").agg(
        *[first_by("ratio", [F.lit(0)], F.col("PRD_DE") == str(y), False).alias(f"u{y}") for y in years]
    )
    areas = raw.select(
        "TBL_ID", "C1", F.lit(False).alias("is_subtotal"),
        *[round_half_even(F.col(f"u{y}"), 2).alias(f"r{y}") for y in years],
        ind.cagr(f"u{years[0]}", f"u{years[-1]}", n).alias("cagr"),
        ind.classify_bands(f"u{years[-1]}").alias("stage"),
    )
    b = sets.bridge(tables.member_sets(spark, data_dir), set_ids)
    means = sets.subtotal_mean(r, b, ["TBL_ID", "PRD_DE"], "C1", "ratio", 2)
    subs = means.groupBy("TBL_ID", "set_id", "label").agg(
        *[first_by("mean_ratio", [F.lit(0)], F.col("PRD_DE") == str(y), False).alias(f"r{y}") for y in years]
    ).select(
        "TBL_ID", F.col("label").alias("C1"), F.lit(True).alias("is_subtotal"), *[f"r{y}" for y in years],
        ind.cagr(f"r{years[0]}", f"r{years[-1]}", n).alias("cagr"),
        ind.classify_bands(f"r{years[-1]}").alias("stage"),
    )
    return areas.unionByName(subs)


def _paired_grid(spark, data_dir, periods_: Sequence[str], items=("T1", "T2")) -> DataFrame:
    """Area values of two items laid onto the national and province spine."""
    v = area_values(cells(spark, data_dir)).where(F.col("ITM_ID").isin(*items))
    both = v.groupBy("TBL_ID").agg(F.countDistinct("ITM_ID").alias("n")).where(F.col("n") == len(items))
    v = v.join(both.select("TBL_ID"), "TBL_ID", "left_semi")
    groups = both.select("TBL_ID")
    members = area_spine(spark, data_dir)
    out = []
    for item in items:
        laid = joins.conform_to_spine(
            v.where(F.col("ITM_ID") == item), groups, ["TBL_ID"], "C1", members, list(periods_), (), True
        ).withColumn("ITM_ID", F.lit(item))
        out.append(laid)
    return out[0].unionByName(out[1])


def paired_metric_timeseries_summary(
    spark: SparkSession, data_dir: str, start: int = 2020, end: int = 2024
) -> DataFrame:
    """Per listed area: two items with their own start and end values and growth."""
    g = _paired_grid(spark, data_dir, [str(start), str(end)])
    n = max(end - start, 1)
    pick = lambda item, y: first_by("value", [F.lit(0)], (F.col("ITM_ID") == item) & (F.col("period") == str(y)), False)
    w = g.groupBy("TBL_ID", F.col("member").alias("code")).agg(
        pick("T1", start).alias(f"a_{start}"), pick("T1", end).alias(f"a_{end}"),
        pick("T2", start).alias(f"b_{start}"), pick("T2", end).alias(f"b_{end}"),
    )
    return w.select(
        "TBL_ID", "code",
        f"a_{start}", f"a_{end}", ind.cagr(f"a_{start}", f"a_{end}", n).alias("a_cagr"),
        f"b_{start}", f"b_{end}", ind.cagr(f"b_{start}", f"b_{end}", n).alias("b_cagr"),
    )


def paired_metric_latest_compare(
    spark: SparkSession, data_dir: str, start: int = 2023, end: int = 2024
) -> DataFrame:
    """Per listed area and item: two years, their difference and percent change."""
    g = _paired_grid(spark, data_dir, [str(start), str(end)])
    metric = F.when(F.col("ITM_ID") == "T1", F.lit("a")).otherwise(F.lit("b"))
    w = g.withColumn("metric", metric).groupBy("TBL_ID", F.col("member").alias("code"), "metric").agg(
        first_by("value", [F.lit(0)], F.col("period") == str(start), False).alias(f"v{start}"),
        first_by("value", [F.lit(0)], F.col("period") == str(end), False).alias(f"v{end}"),
    )
    return w.select(
        "TBL_ID", "code", "metric", f"v{start}", f"v{end}",
        ind.difference(f"v{start}", f"v{end}").alias("diff"), ind.percent_change(f"v{start}", f"v{end}").alias("pct"),
    )


def rank_and_metric_block_summary(
    spark: SparkSession, data_dir: str, start: int = 2020, end: int = 2024, list_sets: Sequence[str] = ("cities", "metro")
) -> DataFrame:
    """Listed areas only: lead item with values, rank and growth, then a second item."""
    v = area_values(cells(spark, data_dir))
    ranks = _item_rank(v)
    v = v.join(ranks.where(F.col("item_rank") <= 2), ["TBL_ID", "ITM_ID"]).where(
        F.col("PRD_DE").isin(str(start), str(end))
    )
    listed = sets.bridge(tables.member_sets(spark, data_dir), list_sets).select("member")
    members = joins.numbered_spine(listed)
    groups = area_values(cells(spark, data_dir)).select("TBL_ID").distinct()
    v = v.withColumn("slot", F.concat(F.col("item_rank").cast("string"), F.lit("_"), F.col("PRD_DE")))
    laid = joins.conform_to_spine(
        v, groups, ["TBL_ID"], "C1", members,
        [f"{r}_{y}" for r in (1, 2) for y in (start, end)], (), True, period_col="slot",
    )
    n = max(end - start, 1)
    pick = lambda r, y: first_by("value", [F.lit(0)], F.col("period") == f"{r}_{y}", False)
    w = laid.groupBy("TBL_ID", F.col("member").alias("C1")).agg(
        pick(1, start).alias(f"lead_{start}"), pick(1, end).alias(f"lead_{end}"),
        pick(2, start).alias(f"second_{start}"), pick(2, end).alias(f"second_{end}"),
    )
    return w.select(
        "TBL_ID", "C1", f"lead_{start}", f"lead_{end}",
        ind.competition_rank(f"lead_{end}", ["TBL_ID"], F.lit(True)).alias("lead_rank"),
        ind.cagr(f"lead_{start}", f"lead_{end}", n).alias("lead_cagr"),
        f"second_{start}", f"second_{end}", ind.cagr(f"second_{start}", f"second_{end}", n).alias("second_cagr"),
    )


def share_summary_from_cells(
    c: DataFrame, member_sets: DataFrame, years: Sequence[int] = REPORT_YEARS, set_ids: Sequence[str] = AREA_SETS
) -> DataFrame:
    """Area rows with yearly values, national share and growth, then summed subtotals."""
    v = area_values(c)
    ycols = year_columns(years)
    areas = drop_all_null(pivot_years(v, ["TBL_ID", "ITM_ID", "C1"], years), ycols)
    b = sets.bridge(member_sets, set_ids)
    subs = sets.subtotal_sum(areas, b, ["TBL_ID", "ITM_ID"], "C1", ycols).select(
        "TBL_ID", "ITM_ID", F.col("label").alias("C1"), F.lit(True).alias("is_subtotal"), *ycols
    )
    rows = areas.select("TBL_ID", "ITM_ID", "C1", F.lit(False).alias("is_subtotal"), *ycols).unionByName(subs)
    w = Window.partitionBy("TBL_ID", "ITM_ID")
    base = F.max(F.when((F.col("C1") == NATIONAL) & ~F.col("is_subtotal"), F.col(ycols[-1]))).over(w)
    return rows.select(
        "TBL_ID", "ITM_ID", "C1", "is_subtotal", *ycols,
        ind.share_pct(ycols[-1], base).alias("share"),
        ind.cagr(ycols[0], ycols[-1], _n_years(years)).alias("cagr"),
    )


def single_metric_share_summary(spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Areas with yearly values, national share and growth, plus summed subtotals."""
    return share_summary_from_cells(cells(spark, data_dir), tables.member_sets(spark, data_dir), years)


def age_distribution_summary(
    spark: SparkSession, data_dir: str, start: int = 2020, end: int = 2024, item: str = "T1"
) -> DataFrame:
    """National age bands by year beside age buckets with share and growth, by position.

    Left: each five-year band (C2 code order) with start and end values. Right: each
    bucket of the member sets plus the total with start and end sums, share of the
    total and growth. Row n pairs the n-th band with the n-th bucket.
    """
    c = age_ratio_cells(spark, data_dir).where((F.col("ITM_ID") == item) & (F.col("C1") == NATIONAL))
    c = c.where(F.col("C3").isNull())
    ys = [str(start), str(end)]
    left = c.where(F.col("C2").isNotNull() & is_five_year_band("C2_NM")).groupBy("TBL_ID", F.col("C2").alias("age_code")).agg(
        F.min("C2_NM").alias("age_name"),
        *[first_by("value", [F.lit(0)], F.col("PRD_DE") == y, True).alias(f"age_{y}") for y in ys],
    )
    b = sets.bridge(tables.member_sets(spark, data_dir), kind="bucket")
    orders = b.groupBy("set_id").agg(F.min("set_order").alias("bucket_order"))
    sums = sets.bucket_totals(c.where(F.col("PRD_DE").isin(*ys)), b.select("set_id", "member").distinct(),
                              ["TBL_ID", "PRD_DE"], "C2", total_codes=("000",))
    right = sums.groupBy("TBL_ID", "bucket").agg(
        *[first_by("value", [F.lit(0)], F.col("PRD_DE") == y, False).alias(f"bucket_{y}") for y in ys]
    ).join(orders.withColumnRenamed("set_id", "bucket"), "bucket", "left")
    total = F.max(F.when(F.col("bucket") == "total", F.col(f"bucket_{end}"))).over(Window.partitionBy("TBL_ID"))
    right = right.withColumn("bucket_share", ind.share_pct(f"bucket_{end}", total)).withColumn(
        "bucket_cagr", ind.cagr(f"bucket_{start}", f"bucket_{end}", max(end - start, 1))
    ).withColumn("bucket_key", F.concat(F.when(F.col("bucket") == "total", "0").otherwise("1"),
                                        F.lpad(F.coalesce(F.col("bucket_order"), F.lit(0)).cast("string"), 6, "0"),
                                        F.col("bucket")))
    z = joins.zip_lists(left, right.drop("bucket_order"), ["TBL_ID"], "age_code", "bucket_key")
    return z.drop("bucket_key").orderBy("TBL_ID", "pos")


def _resolved_q4(c: DataFrame, years: Sequence[int]) -> DataFrame:
    """Per quarterly table, requested Q4 of each year resolved to an available quarter."""
    masks = periods.available_quarter_masks(c, ["TBL_ID"])
    grid = periods.request_grid(c.select("TBL_ID").distinct(), years, (4,))
    return periods.resolve_periods(grid, masks, ["TBL_ID"])


def _at_resolved(c: DataFrame, resolved: DataFrame) -> DataFrame:
    """Cells tagged with the requested year whose resolved quarter they hold."""
    q = periods.with_quarter(c)
    # Every right-side column gets its own name: both sides derive from the same
    # cells, so a shared TBL_ID would be ambiguous in the join.
    r = resolved.select(F.col("TBL_ID").alias("_rt"), F.col("req_year").alias("_ry"), F.col("res_quarter").alias("_rq"))
    cond = (F.col("TBL_ID") == F.col("_rt")) & (F.col("year") == F.col("_ry")) & (F.col("quarter") == F.col("_rq"))
    return q.join(joins.broadcast_if_small(r), cond, "left").drop("_rt")


def category_timeseries_summary(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2021, 2022, 2023, 2024, 2025)
) -> DataFrame:
    """Per category of quarterly tables: values at resolved year-end quarters and growth."""
    allc = cells(spark, data_dir).where(F.col("PRD_SE") == "Q")
    resolved = _resolved_q4(allc, years)
    c = _at_resolved(allc.where(F.col("C1") == NATIONAL), resolved)
    g = c.groupBy("TBL_ID", "ITM_ID", "C2").agg(
        *[first_by("value", [F.col("PRD_DE")], F.col("_ry") == y, False).alias(f"q{y}") for y in years]
    )
    last = resolved.where(F.col("req_year") == years[-1]).select("TBL_ID", F.col("res_label").alias(f"res{years[-1]}"))
    out = g.join(last, "TBL_ID", "left")
    return out.select(
        "TBL_ID", "ITM_ID", "C2", *[f"q{y}" for y in years], f"res{years[-1]}",
        ind.cagr(f"q{years[0]}", f"q{years[-1]}", max(years[-1] - years[0], 1)).alias("cagr"),
    )


def hierarchy_timeseries_summary(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2021, 2022, 2023, 2024, 2025)
) -> DataFrame:
    """Group and detail rows of the code hierarchy with values at resolved year-end quarters.

    One row per distinct (table, item, group, detail, display order) of mapped
    national cells; a value is looked up by (group, detail), first row by C2 code,
    never summed. row_order follows display order (NULLs last).
    """
    allc = cells(spark, data_dir).where(F.col("PRD_SE") == "Q")
    resolved = _resolved_q4(allc, years)
    mapped = dimensions.map_hierarchy(allc.where(F.col("C1") == NATIONAL), tables.hierarchy_codes(spark, data_dir))
    c = _at_resolved(mapped, resolved)
    g = c.groupBy("TBL_ID", "ITM_ID", "group_nm", "detail_nm").agg(
        F.min("display_order").alias("display_order"),
        *[first_by("value", [F.col("C2"), F.col("PRD_DE")], F.col("_ry") == y, False).alias(f"q{y}") for y in years],
    )
    w = Window.partitionBy("TBL_ID", "ITM_ID").orderBy(F.col("display_order").asc_nulls_last(), "group_nm", "detail_nm")
    return g.select(
        "TBL_ID", "ITM_ID", F.row_number().over(w).cast("int").alias("row_order"), "group_nm", "detail_nm",
        "display_order", *[f"q{y}" for y in years],
        ind.cagr(f"q{years[0]}", f"q{years[-1]}", max(years[-1] - years[0], 1)).alias("cagr"),
    )


def category_compare_summary(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2021, 2024)
) -> DataFrame:
    """Declared (group, detail) rows bound to a category code, compared across years.

    The declared rows are the hierarchy entries of each quarterly table; every one
    appears, values taken at each year's resolved year-end quarter for the national
    row. Growth is at 2 dp and the annual change is given alongside.
    """
    allc = cells(spark, data_dir).where(F.col("PRD_SE") == "Q")
    resolved = _resolved_q4(allc, years)
    c = _at_resolved(allc.where(F.col("C1") == NATIONAL), resolved)
    decl = (
        tables.hierarchy_codes(spark, data_dir)
        .select(F.col("tbl_id").alias("TBL_ID"), F.col("code").alias("category"),
                F.trim("group_nm").alias("group_nm"), F.trim("detail_nm").alias("detail_nm"), "display_order")
        .dropDuplicates(["TBL_ID", "category"])
    )
    items = c.select("TBL_ID", "ITM_ID").distinct()
    rows = decl.join(items, "TBL_ID")
    vals = c.groupBy("TBL_ID", "ITM_ID", F.col("C2").alias("category")).agg(
        *[first_by("value", [F.col("PRD_DE")], F.col("_ry") == y, False).alias(f"v{y}") for y in years]
    )
    out = rows.join(vals, ["TBL_ID", "ITM_ID", "category"], "left")
    n = max(years[-1] - years[0], 1)
    w = Window.partitionBy("TBL_ID", "ITM_ID").orderBy(F.col("display_order").asc_nulls_last(), "category")
    return out.select(
        "TBL_ID", "ITM_ID", F.row_number().over(w).cast("int").alias("row_order"), "group_nm", "detail_nm",
        "category", *[f"v{y}" for y in years],
        ind.cagr(f"v{years[0]}", f"v{years[-1]}", n, digits=2).alias("cagr"),
        ind.annual_change(f"v{years[0]}", f"v{years[-1]}", n).alias("annual_change"),
    )


def age_gender_share_compare(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2020, 2024), total_age: str = "000"
) -> DataFrame:
    """Per age band: population, sex ratio and share of all ages for two years, growth."""
    c = cells_of_tables(spark, data_dir, *SEX_SPLIT, "has_c3").where(F.col("C1") == NATIONAL)
    order = nulls_last_key("C2")
    aggs = []
    for y in years:
        at = F.col("PRD_DE") == str(y)
        aggs += [
            first_by("value", order, at & (F.col("C2_NM") == BOTH), False).alias(f"pop_{y}"),
            first_by("value", order, at & (F.col("C2_NM") == MALE), False).alias(f"_m{y}"),
            first_by("value", order, at & (F.col("C2_NM") == FEMALE), False).alias(f"_f{y}"),
        ]
    w = Window.partitionBy("TBL_ID")
    g = c.groupBy("TBL_ID", "ITM_ID", "C3").agg(*aggs).withColumn("lead_item", F.min("ITM_ID").over(w))
    g = g.where((F.col("ITM_ID") == F.col("lead_item")) & F.col("C3").isNotNull())
    cols = ["TBL_ID", "C3"]
    for y in years:
        base = F.max(F.when(F.col("C3") == total_age, F.col(f"pop_{y}"))).over(w)
        cols += [f"pop_{y}", ind.ratio_per_100(f"_m{y}", f"_f{y}").alias(f"ratio_{y}"),
                 ind.share_pct(f"pop_{y}", base).alias(f"share_{y}")]
    cols.append(ind.cagr(f"pop_{years[0]}", f"pop_{years[-1]}", max(years[-1] - years[0], 1)).alias("cagr"))
    return g.select(*cols)


def fertility_latest_compare_summary(
    spark: SparkSession, data_dir: str, start: int = 2023, end: int = 2024, count_item: str = "T1", rate_item: str = "T2"
) -> DataFrame:
    """Per area: a count item in two years with share and change, a rate item with change."""
    v = area_values(cells(spark, data_dir)).where(F.col("ITM_ID").isin(count_item, rate_item))
    both = v.groupBy("TBL_ID").agg(F.countDistinct("ITM_ID").alias("n")).where(F.col("n") == 2)
    v = v.join(both.select("TBL_ID"), "TBL_ID", "left_semi")
    pick = lambda item, y: first_by("value", [F.lit(0)], (F.col("ITM_ID") == item) & (F.col("PRD_DE") == str(y)), False)
    g = v.groupBy("TBL_ID", "C1").agg(
        pick(count_item, start).alias(f"c{start}"), pick(count_item, end).alias(f"c{end}"),
        pick(rate_item, start).alias(f"r{start}"), pick(rate_item, end).alias(f"r{end}"),
    )
    g = drop_all_null(g, [f"c{start}", f"c{end}", f"r{start}", f"r{end}"])
    base = F.max(F.when(F.col("C1") == NATIONAL, F.col(f"c{end}"))).over(Window.partitionBy("TBL_ID"))
    return g.select(
        "TBL_ID", "C1", f"c{start}", f"c{end}", ind.share_pct(f"c{end}", base).alias("share"),
        ind.relative_change(f"c{start}", f"c{end}").alias("c_pct"),
        f"r{start}", f"r{end}", ind.relative_change(f"r{start}", f"r{end}").alias("r_pct"),
    )


# -- composed reports ------------------------------------------------------------

# Metrics of the household report, in output order.
HOUSEHOLD_METRICS = ("pop", "hh", "per_hh")


def multi_source_metrics_from(derived: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Pivot derived metrics to one row per (table, area, metric), years as columns.

    When a (table, area, period) key repeats under several names, the row with the
    smallest name is used.
    """
    long = derived.select(
        "TBL_ID", "C1", "C1_NM", "PRD_DE",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.lit(i + 1).alias("metric_order"), F.col(m).alias("value"))
            for i, m in enumerate(HOUSEHOLD_METRICS)
        ])).alias("m"),
    ).select("TBL_ID", "C1", "C1_NM", "PRD_DE", "m.*")
    long = long.where(F.col("PRD_DE").isin(*[str(y) for y in years]))
    wide = long.groupBy("TBL_ID", "C1", "metric", "metric_order").agg(
        *[first_by("value", nulls_last_key("C1_NM"), F.col("PRD_DE") == str(y), False).alias(f"y{y}") for y in years]
    )
    return drop_all_null(wide, year_columns(years))


def multi_source_metrics(spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Aligned population and households with derived metrics, period by metric."""
    return multi_source_metrics_from(derive_metrics(spark, data_dir), years).select(
        "TBL_ID", "C1", "metric", F.col("metric_order").cast("int"), *year_columns(years)
    )


def district_report_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """District series by year, repeated district names qualified by their province."""
    p = pivot_periods(spark, data_dir)
    c = cells(spark, data_dir)
    district_tables = c.where(F.length("C1") == 5).select("TBL_ID").distinct()
    labels = dimensions.qualify_region_names(tables.observations(spark, data_dir)).select(
        "TBL_ID", F.col("code").alias("C1"), "label"
    )
    out = p.join(district_tables, "TBL_ID", "left_semi").join(labels, ["TBL_ID", "C1"], "left")
    return out.select("TBL_ID", "ITM_ID", "C1", "label", *year_columns(REPORT_YEARS))


def stack_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly area pivots of every table stacked, with block order and title."""
    p = pivot_periods(spark, data_dir)
    blocks = p.select("TBL_ID").distinct()
    blocks = blocks.withColumn("block_order", F.dense_rank().over(Window.orderBy("TBL_ID")).cast("int"))
    titles = tables.stat_tables(spark, data_dir).select(F.col("tbl_id").alias("TBL_ID"), F.col("tbl_nm").alias("block_title"))
    w = Window.partitionBy("TBL_ID").orderBy("C1", "ITM_ID")
    out = p.join(blocks, "TBL_ID").join(titles.dropDuplicates(["TBL_ID"]), "TBL_ID", "left")
    return out.select(
        "block_order", "block_title", F.row_number().over(w).cast("int").alias("row_order"),
        "TBL_ID", "ITM_ID", "C1", *year_columns(REPORT_YEARS),
    )


def quarterly_facility_report(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2021, 2022, 2023, 2024, 2025)
) -> DataFrame:
    """Per region and facility group of quarterly tables: the year's latest quarter.

    Cells keep each year's highest quarter of their table, get their hierarchy
    group, and details are summed per (region, group). Each year column carries
    the value at that year's latest quarter; period columns say which quarter.
    """
    allc = cells(spark, data_dir).where(F.col("PRD_SE") == "Q")
    latest = periods.latest_quarter_per_year(allc, ["TBL_ID"])
    # One quarter may be spelled in several ways; the spelling loaded last stands for the cell.
    key = ["TBL_ID", "ITM_ID", "C1", "C2", "C3", "year"]
    last = F.max_by(F.struct("value", "period"), F.struct("loaded_at", "request_seq", "rec_pos"))
    latest = latest.groupBy(*key).agg(last.alias("last")).select(*key, "last.*")
    mapped = dimensions.map_hierarchy(latest, tables.hierarchy_codes(spark, data_dir))
    per = mapped.groupBy("TBL_ID", "ITM_ID", "C1", "group_nm", "year").agg(
        F.sum("value").alias("value"), F.max("period").alias("period"), F.min("display_order").alias("display_order")
    )
    g = per.groupBy("TBL_ID", "ITM_ID", "C1", "group_nm").agg(
        F.min("display_order").alias("display_order"),
        *[first_by("value", [F.lit(0)], F.col("year") == y, False).alias(f"v{y}") for y in years],
        *[first_by("period", [F.lit(0)], F.col("year") == y, False).alias(f"p{y}") for y in years],
    )
    return g.withColumn(
        "cagr", ind.cagr(f"v{years[0]}", f"v{years[-1]}", max(years[-1] - years[0], 1))
    )


