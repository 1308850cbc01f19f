"""Reports on tables with certain members scan the cells at most twice, and lay items out wide."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabulon.plans import metrics, reports
from tests.conftest import data_dir
from tests.helpers import obs_row, observations


@pytest.mark.parametrize("report", [
    metrics.sex_ratio, metrics.pivot_multi, reports.year_gender_mix, reports.latest_profile_summary,
    reports.timeseries_profile_summary, reports.age_gender_share_compare,
])
def test_cells_are_scanned_at_most_twice(spark, report):
    plan = report(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert 1 <= plan.count("FileScan") - plan.count("/traits") <= 2


@pytest.fixture
def sexes(spark, scratch):
    rows = []
    for area, name, scale in (("00", "전국", 10), ("11", "서울특별시", 1)):
        for i, sex in enumerate(("계", "남자", "여자")):
            for year in (2020, 2024):
                rows.append(obs_row(1, len(rows), "T", str(year), area, str(scale * (year - 2000 + i)), c1_nm=name, c2=str(i), c2_nm=sex))
    rows.append(obs_row(1, 98, "T", "2024", "00", "7", c2="0", c2_nm="계", item="T2", c1_nm="전국"))
    rows.append(obs_row(1, 99, "T", "2023", "00", "7", c2="0", c2_nm="계", item="T0", c1_nm="전국"))
    observations(spark, rows).write.parquet(f"{scratch}/observations.parquet")
    return scratch


def test_one_wide_row_per_item_with_headers_that_stay(spark, sexes):
    reports.year_gender_mix(spark, sexes, years=(2020, 2024)).write.parquet(f"{sexes}/wide")
    wide = spark.read.parquet(f"{sexes}/wide")
    got = {r.ITM_ID: r for r in wide.collect()}
    assert set(got) == {"T1", "T2"}
    assert (got["T1"].r00_t2020, got["T1"].r00_m2024, got["T1"].r11_t2024, got["T1"].r11_f2024) == (200, 250, 24, 26)
    assert (got["T2"].r00_t2024, got["T2"].r11_t2024) == (7, None)
    headers = {f.name: f.metadata.get("header") for f in wide.schema}
    assert headers["r11_t2020"] == ["서울특별시", "2020"] and headers["r00_m2024"] == ["전국", "2024 남자"]


def test_share_needs_the_first_item_of_the_table(spark, sexes):
    got = {r.ITM_ID: r.share for r in reports.latest_profile_summary(spark, sexes).collect()}
    assert got == {"T1": None, "T2": None}
    assert {r.ITM_ID: r.share for r in reports.latest_profile_summary(spark, sexes, year=2023).collect()} == {"T0": 100.0}
