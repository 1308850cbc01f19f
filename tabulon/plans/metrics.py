"""Indicator, member-set, pivot and alignment plans over current cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators import indicators as ind
from tabulon.operators import joins, reshape, sets
from tabulon.operators.reshape import TOTAL_CODES, area_cells, first_by, is_total_or_null, nulls_last_key
from tabulon.plans.common import (
    AREA_SETS, BOTH, FEMALE, MALE, NATIONAL, REPORT_YEARS, area_values, cells, cells_of_tables, yearly,
)
from tabulon.sources import tables

SERIES = ["TBL_ID", "ITM_ID", "C1", "C2", "C3"]
# Five-year age codes of the young-women and elderly slices of the ageing ratio.
YOUNG_WOMEN_CODES = ("025", "030", "035", "040")
ELDERLY_CODES = ("070", "075", "080", "085", "090", "095", "100", "105")
SURVEY_TOTAL_CODES = ("0", "00", "000", "B00")


# -- growth and change of every yearly series -------------------------------------

def _endpoints(spark, data_dir, start: int, end: int) -> DataFrame:
    return ind.series_endpoints(yearly(cells(spark, data_dir)), SERIES, str(start), str(end))


def cagr(spark: SparkSession, data_dir: str, start: int = 2020, end: int = 2024) -> DataFrame:
    """Compound annual growth of every yearly series between two years, in percent."""
    e = _endpoints(spark, data_dir, start, end)
    return e.withColumn("cagr", ind.cagr("s", "e", max(end - start, 1)))


def annual_change(spark: SparkSession, data_dir: str, start: int = 2020, end: int = 2024) -> DataFrame:
    """Average change per year of every yearly series between two years."""
    e = _endpoints(spark, data_dir, start, end)
    return e.withColumn("annual_change", ind.annual_change("s", "e", max(end - start, 1)))


def period_change(spark: SparkSession, data_dir: str, start: int = 2023, end: int = 2024) -> DataFrame:
    """Difference and percent change of every yearly series between two years."""
    e = _endpoints(spark, data_dir, start, end)
    return e.withColumn("diff", ind.difference("s", "e")).withColumn("pct", ind.percent_change("s", "e"))


# -- ratios and shares -----------------------------------------------------------------

def sex_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Males per 100 females per area, item and period of tables split by sex."""
    c = cells_of_tables(spark, data_dir, "has_male", "has_female")
    c = c.where(F.col("C2_NM").isin(MALE, FEMALE))
    g = c.groupBy("TBL_ID", "ITM_ID", "C1", "C3", "PRD_DE").agg(
        first_by("value", nulls_last_key("C2"), F.col("C2_NM") == MALE, False).alias("male"),
        first_by("value", nulls_last_key("C2"), F.col("C2_NM") == FEMALE, False).alias("female"),
    )
    return g.withColumn("ratio", ind.ratio_per_100("male", "female"))


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's value as a percentage of the stored national total row."""
    out = ind.share_of_total(cells(spark, data_dir))
    return out.select("TBL_ID", "ITM_ID", "C1", "C2", "C3", "PRD_DE", "value", "total", "share")


def sum_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of member values per (table, item, period, C2 name), NULL as zero."""
    c = cells(spark, data_dir).where(F.col("C1") != NATIONAL)
    return c.groupBy("TBL_ID", "ITM_ID", "PRD_DE", "C2_NM").agg(
        F.sum(F.coalesce(F.col("value"), F.lit(0.0))).alias("total"),
        F.count(F.lit(1)).cast("bigint").alias("cells"),
    )


def age_ratio_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of tables with five-year age bands."""
    return cells_of_tables(spark, data_dir, "has_five_year_ages")


def ageing_ratios(c: DataFrame, item: str = "T1") -> DataFrame:
    """Young-women over elderly ratio per (table, area, period)."""
    is_item = F.col("ITM_ID") == item
    return ind.ratio_of_sums(
        c,
        ["TBL_ID", "C1", "PRD_DE"],
        is_item & F.col("C2").isin(*YOUNG_WOMEN_CODES),
        is_item & F.col("C2").isin(*ELDERLY_CODES),
    )


def ratio_of_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, area and period: young-women sum over elderly sum."""
    return ageing_ratios(age_ratio_cells(spark, data_dir)).select("TBL_ID", "C1", "PRD_DE", "num", "den", "ratio")


def classify_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratios of ratio_of_sums classified into five risk stages."""
    r = ratio_of_sums(spark, data_dir)
    return r.select("TBL_ID", "C1", "PRD_DE", "ratio", ind.classify_bands("ratio").alias("stage"))


# -- member sets ---------------------------------------------------------------------

def subtotal_sum(spark: SparkSession, data_dir: str, set_ids: Sequence[str] = AREA_SETS) -> DataFrame:
    """Area cells plus one summed row per subtotal set with a present member."""
    c = yearly(cells(spark, data_dir)).where(F.col("C2").isNull() & F.col("C3").isNull())
    b = sets.bridge(tables.member_sets(spark, data_dir), set_ids)
    subs = sets.subtotal_sum(c, b, ["TBL_ID", "ITM_ID", "PRD_DE"], "C1", ["value"])
    members = c.select("TBL_ID", "ITM_ID", "PRD_DE", F.col("C1").alias("label"), F.lit(False).alias("is_subtotal"), "value")
    totals = subs.select("TBL_ID", "ITM_ID", "PRD_DE", "label", F.lit(True).alias("is_subtotal"), "value")
    return members.unionByName(totals)


def subtotal_mean(spark: SparkSession, data_dir: str, set_ids: Sequence[str] = AREA_SETS) -> DataFrame:
    """Per subtotal set, table and period: mean of members' ageing ratios, 2 dp."""
    r = ageing_ratios(age_ratio_cells(spark, data_dir))
    b = sets.bridge(tables.member_sets(spark, data_dir), set_ids)
    out = sets.subtotal_mean(r, b, ["TBL_ID", "PRD_DE"], "C1", "ratio", 2)
    return out.select("TBL_ID", "PRD_DE", "set_id", "label", F.col("members").cast("bigint"), "mean_ratio")


def bucket_totals(spark: SparkSession, data_dir: str, item: str = "T1") -> DataFrame:
    """Per table, area and period: sums of age-code buckets and of the total code."""
    c = age_ratio_cells(spark, data_dir).where(F.col("ITM_ID") == item)
    b = sets.bridge(tables.member_sets(spark, data_dir), kind="bucket").select("set_id", "member").distinct()
    out = sets.bucket_totals(c, b, ["TBL_ID", "C1", "PRD_DE"], "C2", total_codes=("000",))
    return out.select("TBL_ID", "C1", "PRD_DE", "bucket", "value")


def survey_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells(spark, data_dir).where(F.col("C1").startswith("A"))


def fan_out_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey values repeated for every segment set listing their segment code."""
    c = survey_cells(spark, data_dir)
    per = c.groupBy("TBL_ID", "ITM_ID", "C1", "C2", "PRD_DE").agg(
        first_by("value", nulls_last_key("C3"), None, False).alias("value")
    )
    b = sets.bridge(tables.member_sets(spark, data_dir), kind="segment").select("set_id", "member").distinct()
    return sets.fan_out(per, b, "C1").select("set_id", "TBL_ID", "ITM_ID", "C1", "C2", "PRD_DE", "value")


def survey_response_shares(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Per segment set, segment and response category: share of the segment total."""
    c = survey_cells(spark, data_dir).where(F.col("PRD_DE") == str(year))
    per = c.groupBy("TBL_ID", "ITM_ID", "C1", "C2").agg(
        first_by("value", nulls_last_key("C3"), None, False).alias("value")
    )
    total = F.min(F.when(F.col("C2").isin(*SURVEY_TOTAL_CODES), F.struct(F.col("C2"), F.col("value"))))
    from pyspark.sql import Window

    per = per.withColumn("total", total.over(Window.partitionBy("TBL_ID", "ITM_ID", "C1"))["value"])
    per = per.withColumn("share", ind.share_pct("value", "total"))
    b = sets.bridge(tables.member_sets(spark, data_dir), kind="segment").select("set_id", "member").distinct()
    return sets.fan_out(per, b, "C1").select("set_id", "TBL_ID", "ITM_ID", "C1", "C2", "value", "share")


# -- alignment and formulas -------------------------------------------------------------

ALIGN_KEYS = ["TBL_ID", "C1", "C1_NM", "PRD_DE"]


def aligned(spark: SparkSession, data_dir: str, pop_item: str = "T1", hh_item: str = "T2") -> DataFrame:
    c = area_cells(yearly(cells(spark, data_dir)))
    return joins.align_metrics(
        c, ALIGN_KEYS, [("pop", F.col("ITM_ID") == pop_item), ("hh", F.col("ITM_ID") == hh_item)]
    )


def align_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and households of each table aligned on area and period."""
    a = aligned(spark, data_dir)
    return a.withColumn("per_hh", ind.round_half_even(F.try_divide(F.col("pop"), F.col("hh")), 2))


# Household formulas, evaluated in order; later ones see earlier rounded results.
HOUSEHOLD_FORMULAS = (
    ("per_hh", "try_divide(pop, hh)", 2),
    ("pop_k", "try_divide(pop, 1000)", 1),
    ("ratio_check", "per_hh * hh", None),
)


def derive_metrics(spark: SparkSession, data_dir: str, formulas=HOUSEHOLD_FORMULAS) -> DataFrame:
    """Aligned metrics with derived formula columns."""
    return joins.derive_metrics(aligned(spark, data_dir), formulas)


# Display labels of the household metrics, in output order.
HOUSEHOLD_LABELS = (("pop", "인구"), ("hh", "가구"), ("per_hh", "가구당 인구"))


def unpivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived metrics as long rows of metric label and value."""
    return reshape.unpivot_metrics(derive_metrics(spark, data_dir), ALIGN_KEYS, HOUSEHOLD_LABELS)


# -- pivots ---------------------------------------------------------------------------------

def pivot_periods(spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Areas by year: one row per table, item and area, one column per year."""
    a = area_cells(yearly(cells(spark, data_dir))).where(F.col("C1").isNotNull())
    out = reshape.pivot_years(a, ["TBL_ID", "ITM_ID", "C1"], years, nulls_last_key("C2", "C3"), True)
    return reshape.drop_all_null(out, reshape.year_columns(years))


def pivot_multi(spark: SparkSession, data_dir: str, years: Sequence[int] = (2023, 2024)) -> DataFrame:
    """One column per (sex, year) pair: t_, m_ and f_ prefixes for total, male, female."""
    c = cells_of_tables(spark, data_dir, "has_both", "has_male", "has_female", frequency="Y")
    combos = [((lab, str(y)), f"{p}_{y}") for lab, p in ((BOTH, "t"), (MALE, "m"), (FEMALE, "f")) for y in years]
    return reshape.pivot_multi(c, ["TBL_ID", "ITM_ID", "C1"], ["C2_NM", "PRD_DE"], combos, order=nulls_last_key("C3"))


def default_pivot(
    spark: SparkSession, data_dir: str, tbl_id: str = "DT_7PX0101M", item: str = "T1", year: int = 2024
) -> DataFrame:
    """A monthly table by area name and month, headers as YYYY.MM in column metadata."""
    c = cells(spark, data_dir).where((F.col("TBL_ID") == tbl_id) & (F.col("ITM_ID") == item))
    c = c.withColumn("area_name", F.col("C1_NM"))
    months = [(f"{year}{m:02d}", f"m{year}_{m:02d}") for m in range(1, 13)]
    out = reshape.pivot(c, ["area_name"], "PRD_DE", months, order=nulls_last_key("C1", "C2", "C3"))
    return out.select(
        "area_name",
        *[F.col(name).alias(name, metadata={"header": f"{p[:4]}.{p[4:]}"}) for p, name in months],
    )


def sum_pivot(spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Per area and year, the sum over member categories (NULL as 0), years as columns."""
    c = cells_of_tables(spark, data_dir, "has_c2", frequency="Y")
    c = c.where(~F.col("C2").isin(*TOTAL_CODES) & is_total_or_null("C3"))
    return reshape.sum_pivot(c, ["TBL_ID", "ITM_ID", "C1"], years)


# -- ordering and ranking -------------------------------------------------------------

def rank_excluding_total(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Areas ranked by value within each table and item, the national total unranked."""
    v = area_values(cells(spark, data_dir)).where(F.col("PRD_DE") == str(year))
    rank = ind.competition_rank("value", ["TBL_ID", "ITM_ID"], F.col("C1") != NATIONAL)
    return v.select("TBL_ID", "ITM_ID", "C1", "value", rank.alias("rank"))


def order_by_members(
    spark: SparkSession, data_dir: str, list_sets: Sequence[str] = ("cities", "metro")
) -> DataFrame:
    """Areas ordered by an explicit member list, unlisted ones last in code order."""
    from pyspark.sql import Window

    codes = cells(spark, data_dir).where(F.col("C1").isNotNull()).select("TBL_ID", "C1").distinct()
    b = sets.bridge(tables.member_sets(spark, data_dir), list_sets)
    prec = F.array_position(F.array(*[F.lit(s) for s in list_sets]), F.col("set_id"))
    listed = b.groupBy("member").agg(F.min(F.struct(prec.alias("p"), F.col("member").alias("m"))).alias("pos"))
    j = codes.join(listed, codes["C1"] == listed["member"], "left")
    w = Window.partitionBy("TBL_ID").orderBy(F.col("pos").isNull(), F.col("pos"), F.col("C1"))
    return j.select(
        "TBL_ID", "C1", F.col("pos").isNotNull().alias("listed"), F.row_number().over(w).cast("int").alias("row_order")
    )


def label_first_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item name on the first area row of each item block, '' on the rest."""
    from pyspark.sql import Window

    c = cells(spark, data_dir)
    names = c.groupBy("TBL_ID", "ITM_ID").agg(F.min("ITM_NM").alias("ITM_NM"))
    rows = pivot_periods(spark, data_dir).select("TBL_ID", "ITM_ID", "C1")
    w = Window.partitionBy("TBL_ID", "ITM_ID").orderBy("C1")
    j = rows.join(names, ["TBL_ID", "ITM_ID"], "left").withColumn("row_order", F.row_number().over(w).cast("int"))
    label = F.when(F.col("row_order") == 1, F.coalesce(F.col("ITM_NM"), F.lit(""))).otherwise(F.lit(""))
    return j.select("TBL_ID", "ITM_ID", "C1", "row_order", label.alias("item_label"))


# -- spines and zips ------------------------------------------------------------------

def area_spine(spark: SparkSession, data_dir: str, levels: Sequence[int] = (0, 1)) -> DataFrame:
    """Areas of the given levels ordered by code, numbered from 1."""
    return joins.numbered_spine(tables.areas(spark, data_dir).where(F.col("level").isin(*levels)).select("code"))


def conform_to_spine(spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Every (table, item) laid onto the national and province spine for each year."""
    c = yearly(cells(spark, data_dir))
    items = c.select("TBL_ID", "ITM_ID").distinct()
    members = area_spine(spark, data_dir)
    a = area_cells(c)
    out = joins.conform_to_spine(
        a, items, ["TBL_ID", "ITM_ID"], "C1", members, [str(y) for y in years], nulls_last_key("C2", "C3"), False
    )
    return out.select(
        "TBL_ID", "ITM_ID", F.col("row_order").cast("int"), F.col("member").alias("code"),
        F.col("period").cast("int").alias("year"), "value",
    )


def zip_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: its C2 codes and its items side by side by position."""
    c = cells(spark, data_dir)
    left = c.where(F.col("C2").isNotNull()).select("TBL_ID", F.col("C2").alias("left_code")).distinct()
    right = c.select("TBL_ID", F.col("ITM_ID").alias("right_item")).distinct().join(
        left.select("TBL_ID").distinct(), "TBL_ID", "left_semi"
    )
    out = joins.zip_lists(left, right, ["TBL_ID"], "left_code", "right_item")
    return out.select("TBL_ID", "pos", "left_code", "right_item")
