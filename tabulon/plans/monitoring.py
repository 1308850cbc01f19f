"""Cell table, revisions and data-quality plans over the landed observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions import canonical_period, clean_code, parse_value, period_sort_key, trim_ws
from tabulon.operators import cells as cell_ops
from tabulon.operators import conform, dimensions, quality
from tabulon.operators.cells import CELL_KEY, SERIES_KEY
from tabulon.plans.common import cells
from tabulon.session import new_work_dir
from tabulon.sources import tables
from tabulon.sources.store import written

# Load-time cutoff of the default change report.
DEFAULT_CUTOFF = "2025-07-01 00:00:00+00:00"


def current_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every cell: the latest revision of each cell wins.

    This is the shared cell table, built once per version of the observation
    files (see ``cells``) and read by the reports.
    """
    return cells(spark, data_dir).select(*cell_ops.CURRENT_COLUMNS)


def dedupe_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation table with records landed twice kept once."""
    return cell_ops.dedupe_records(tables.observations(spark, data_dir))


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell: first non-NULL value and first row's value in load order."""
    return cell_ops.first_per_key(tables.observations(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose value text changed, with version counts and first/last texts."""
    return cell_ops.revision_history(tables.observations(spark, data_dir))


def coerce_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of raw value texts: numeric reading and row count per distinct DT."""
    counts = tables.observations(spark, data_dir).groupBy("DT").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    v = parse_value("DT")
    return counts.select("DT", v.alias("value"), F.coalesce(v, F.lit(0.0)).alias("value_or_zero"), "rows")


def validate_observations(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Records breaking a rule, one row per (record, rule), written to a quarantine dataset."""
    out = quality.validate_observations(tables.observations(spark, data_dir), tables.stat_tables(spark, data_dir))
    return written(out, path or new_work_dir(spark, "invalid_observations"))


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: latest period, last load, cell count and revised cells."""
    summary = cells(spark, data_dir)
    per_table = summary.groupBy("TBL_ID").agg(
        F.max(
            F.struct(period_sort_key("PRD_DE", "PRD_SE").alias("k"), canonical_period("PRD_DE", "PRD_SE").alias("p"))
        ).alias("latest"),
        F.max("loaded_at").alias("last_loaded"),
        F.count(F.lit(1)).cast("bigint").alias("cells"),
        F.sum(F.col("revised").cast("long")).cast("bigint").alias("revised"),
    )
    catalog = tables.stat_tables(spark, data_dir).select(F.col("tbl_id").alias("TBL_ID")).distinct().withColumn(
        "in_catalog", F.lit(True)
    )
    j = per_table.join(catalog, "TBL_ID", "full")
    return j.select(
        "TBL_ID",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        F.col("latest.p").alias("latest_period"),
        "last_loaded",
        F.coalesce("cells", F.lit(0).cast("bigint")).alias("cells"),
        F.coalesce("revised", F.lit(0).cast("bigint")).alias("revised"),
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: which level holds areas, sexes and ages, and the items, frequencies and years it has."""
    return quality.table_profile(tables.observations(spark, data_dir), tables.areas(spark, data_dir))


def changed_tables_since(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Cells whose current value changed after a load-time cutoff."""
    return quality.changed_cells_since(tables.observations(spark, data_dir), cutoff)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells first landed after a later period of the same series had landed."""
    return quality.late_cells(cells(spark, data_dir))


def area_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes under several names and names shared by several codes."""
    return dimensions.area_name_conflicts(tables.observations(spark, data_dir))


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's members per classification level in order of first appearance."""
    return dimensions.distinct_members(tables.observations(spark, data_dir))


def total_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored national totals against the sum of their province rows."""
    return quality.total_consistency(cells(spark, data_dir), tables.areas(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods missing inside each yearly or monthly series."""
    return quality.series_gaps(cells(spark, data_dir))


def yoy_change_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of every monthly series."""
    out = quality.year_over_year(cells(spark, data_dir))
    return out.select(*CELL_KEY, "value", "prev", "yoy")


def approx_distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cells per table, with the exact row count."""
    obs = tables.observations(spark, data_dir)
    key = [F.col("ITM_ID"), clean_code("C1"), clean_code("C2"), clean_code("C3"), trim_ws("PRD_DE")]
    # Hash NULL codes distinctly from empty ones.
    key = [F.struct(k.isNull(), k) for k in key]
    return quality.approx_distinct_per_group(obs, ["TBL_ID"], key)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of current values per table and item."""
    q = quality.approx_quantiles(cells(spark, data_dir), ["TBL_ID", "ITM_ID"])
    return q.select(
        "TBL_ID",
        "ITM_ID",
        "n",
        F.when(F.col("n") > 0, F.col("q")[0]).alias("p50"),
        F.when(F.col("n") > 0, F.col("q")[1]).alias("p90"),
    )


def cell_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of every cell with the time span in which it was current."""
    return cell_ops.cell_versions(tables.observations(spark, data_dir))


def request_scope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each landed response holds beside what its request asked for."""
    return quality.request_scope(tables.observations(spark, data_dir), tables.requests(spark, data_dir))


def conformed_cells(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Cells of all tables by area, sex, age range and period, written as a table.

    Cells with an unreadable period go to a quarantine beside it.
    """
    work_dir = work_dir or new_work_dir(spark, "conformed")
    conformed, unreadable = conform.conform_cells(cells(spark, data_dir), tables.areas(spark, data_dir))
    unreadable.write.parquet(f"{work_dir}/quarantine")
    return written(conformed, f"{work_dir}/cells")


def cross_table_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures that several tables publish for the same thing, with their spread."""
    conformed, _ = conform.conform_cells(cells(spark, data_dir), tables.areas(spark, data_dir))
    return conform.compare_tables(conformed)


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation over provinces of every two indicators of yearly tables, year by year."""
    return conform.indicator_correlations(cells(spark, data_dir), tables.areas(spark, data_dir))


__all__ = [
    "current_cell_values", "dedupe_landed_records", "first_per_key", "revision_history", "coerce_measure",
    "validate_observations", "table_freshness", "changed_tables_since", "late_arrivals", "area_name_conflicts",
    "distinct_members", "total_consistency_check", "series_gaps", "yoy_change_monthly", "approx_distinct_cells",
    "approx_value_quantiles", "cell_versions", "request_scope_audit", "conformed_cells", "cross_table_compare",
    "indicator_correlations", "table_profile", "SERIES_KEY",
]
