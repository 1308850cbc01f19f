"""End-to-end jobs: results equal the direct computation, and re-runs change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F
from tabulon.plans import jobs, reports
from tests.conftest import assert_same_rows, data_dir, rows_of_spark
from tests.helpers import obs_row, observations


def test_area_share_report_job_takes_in_new_records_on_a_later_run(spark, scratch):
    source, d, work = data_dir("sf0.001"), f"{scratch}/data", f"{scratch}/job"
    for name in ("requests", "payloads", "member_sets"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{d}/{name}.parquet")
    obs = spark.read.parquet(f"{source}/observations.parquet")
    obs.write.parquet(f"{d}/observations.parquet")
    first = jobs.area_share_report_job(spark, d, work_dir=work)
    cols = first.columns
    before = rows_of_spark(first, cols)
    # Revised values made up for the test: every number gets another digit.
    revised = obs.where("PRD_DE = '2024' and C1 = '11'").withColumns(
        {"DT": F.concat("DT", F.lit("7")), "loaded_at": F.col("loaded_at") + F.expr("INTERVAL 9 YEARS")}
    )
    revised.write.mode("append").parquet(f"{d}/observations.parquet")
    again = rows_of_spark(jobs.area_share_report_job(spark, d, work_dir=work), cols)
    assert again != before
    assert_same_rows(again, rows_of_spark(jobs.area_share_report_job(spark, d, work_dir=f"{scratch}/fresh"), cols))


def test_facility_report_counts_a_quarter_in_two_spellings_once(spark, scratch):
    rows = [
        obs_row(1, 0, "t", "2021.1/4", "11", "5", se="Q", c2="a", minutes=1),
        obs_row(2, 0, "t", "2021Q1", "11", "7", se="Q", c2="a", minutes=2),
        obs_row(3, 0, "t", "2021.1/4", "11", "10", se="Q", c2="b", minutes=1),
    ]
    observations(spark, rows).write.parquet(f"{scratch}/observations.parquet")
    codes = [("t", "a", "clinics", "one", 1), ("t", "b", "clinics", "two", 2)]
    spark.createDataFrame(codes, "tbl_id string, code string, group_nm string, detail_nm string, display_order int").write.parquet(
        f"{scratch}/hierarchy_codes.parquet"
    )
    got = reports.quarterly_facility_report(spark, scratch).collect()
    assert [(r.group_nm, r.v2021) for r in got] == [("clinics", 17.0)]
