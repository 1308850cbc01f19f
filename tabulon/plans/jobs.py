"""End-to-end jobs: land, merge, publish, with outputs on shared storage.

Jobs write under a folder they are given (by default a fresh folder under the
session's ``spark.checkpoint.dir``), keep their cell table in a versioned store
and name every step's batch, so re-running a stopped job resumes where it stopped
and re-running a finished one changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.cell_table import CellTable
from tabulon.plans import landing
from tabulon.plans.common import cell_table
from tabulon.plans.reports import share_summary_from_cells
from tabulon.session import new_work_dir
from tabulon.sources import bundle, tables
from tabulon.sources import payloads as payload_ops

# Run date of the published bundles unless the caller gives one.
DEFAULT_RUN_DATE = date(2025, 10, 1)


def land_and_merge(spark: SparkSession, data_dir: str, work_dir: str) -> CellTable:
    """The cells of the landed observations and of cube payloads not flattened yet.

    A branch of the stored cell table takes in the payloads' records; only the buckets they
    touch are written, and the stored table stays as it is. Unusable bodies go to a
    quarantine. The branch is named by the state of its input files: a repeated call finds
    it complete and merges nothing.
    """
    inputs = [tables.fingerprint(spark, tables.table_path(data_dir, t)) for t in ("observations", "payloads", "requests")]
    records, quarantine = payload_ops.land_cube_records(tables.payloads(spark, data_dir), tables.requests(spark, data_dir))
    quarantine.write.mode("overwrite").parquet(f"{work_dir}/quarantine")
    table = cell_table(spark, data_dir).branch(f"{work_dir}/cells/{'-'.join(inputs)}")
    table.merge(records, "payloads")
    return table


def area_share_report_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Yearly area report from landed observations plus landable cube payloads.

    Steps: land payloads (unusable bodies to a quarantine), upsert the cell
    table, write the report partitioned by table, a raw extract and a manifest.
    Returns the report as written.
    """
    work_dir = work_dir or new_work_dir(spark, "area_share_report")
    table = land_and_merge(spark, data_dir, work_dir)
    report = share_summary_from_cells(table.current_cells(), tables.member_sets(spark, data_dir))
    extract = landing.source_extract(spark, data_dir)
    manifest = bundle.write_report_bundle(
        spark, work_dir, "reports", "area_share", run_date,
        raw=[("households raw", extract)], views=[("area share", report)], partition_by=["TBL_ID"],
    )
    path = manifest.where(F.col("kind") == "view").select("path").first()[0]
    return spark.read.parquet(path).select(
        "TBL_ID", "ITM_ID", "C1", "is_subtotal", "y2020", "y2021", "y2022", "y2023", "y2024", "share", "cagr"
    )


def write_report_bundle(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish a job's raw extract and report views under a dated folder; returns the manifest."""
    from tabulon.plans import metrics, reports

    work_dir = work_dir or new_work_dir(spark, "bundle")
    raw = [("households raw", landing.source_extract(spark, data_dir))]
    views = [
        ("area pivot", metrics.pivot_periods(spark, data_dir)),
        ("area share", reports.single_metric_share_summary(spark, data_dir)),
        ("area ranks", reports.rank_timeseries(spark, data_dir)),
    ]
    return bundle.write_report_bundle(spark, work_dir, "reports", "population", run_date, raw, views, ["TBL_ID"])


def multi_source_metrics_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    sources: Sequence[str] = ("population", "households"),
    merge_keys: Sequence[str] = ("C1", "C1_NM", "PRD_DE"),
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Years by metric of several sources, as written beside their raw extracts.

    Each source must have the merge keys.
    """
    from tabulon.plans.reports import multi_source_metrics

    work_dir = work_dir or new_work_dir(spark, "multi_source")
    raw = []
    for s in sources:
        rows = landing.source_records(spark, data_dir, [s])
        missing = [k for k in merge_keys if k not in rows.columns]
        if missing:
            raise ValueError(f"source {s} lacks merge keys {missing}")
        raw.append((f"{s} raw", rows.drop("source", "source_pos")))
    views = [("metric pivot", multi_source_metrics(spark, data_dir))]
    manifest = bundle.write_report_bundle(spark, work_dir, "reports", "households", run_date, raw, views, ["TBL_ID"])
    path = manifest.where(F.col("kind") == "view").select("path").first()[0]
    return spark.read.parquet(path).select(*views[0][1].columns)
