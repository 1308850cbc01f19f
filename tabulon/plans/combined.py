"""Reports that combine measures of different tables, found by item name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions import clean_name
from tabulon.operators import measures
from tabulon.plans.common import cells
from tabulon.plans.jobs import DEFAULT_RUN_DATE
from tabulon.session import new_work_dir
from tabulon.sources import bundle, tables
from tabulon.sources.store import written

PEOPLE = {"population": "총인구(명)", "male": "남자인구(명)", "female": "여자인구(명)"}
HOUSEHOLDS = "세대수(세대)"
FLOWS = {"births": "출생아수(명)", "deaths": "사망자수(명)", "moved_in": "전입(명)", "moved_out": "전출(명)"}


def _publish(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    run_date: date,
    name: str,
    report: DataFrame,
    sources: Mapping[str, Mapping[str, str]],
    rows: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Write the sources' raw records, a check of each source, the report and its pivot; returns the report as written."""
    report = written(report, new_work_dir(spark, name))
    observations, item = tables.observations(spark, data_dir), clean_name("ITM_NM")
    raw = [(f"{source} raw", observations.where(item.isin(*items.values()))) for source, items in sources.items()]
    checks = measures.check_sources(cells(spark, data_dir), {m: i for items in sources.values() for m, i in items.items()})
    pivot = report.groupBy(*rows).pivot("PRD_DE").agg(*[F.first(v).alias(v) for v in values])
    views = [("source check", checks), (name, report), ("area pivot", pivot)]
    bundle.write_report_bundle(spark, work_dir or new_work_dir(spark, "combined"), "reports", name, run_date, raw, views)
    return report


def household_population_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """People per household and sex ratio by area and year, from population and household tables."""
    report = measures.household_population(cells(spark, data_dir), tables.areas(spark, data_dir), PEOPLE, HOUSEHOLDS)
    sources = {"population": PEOPLE, "households": {"households": HOUSEHOLDS}}
    values = [*PEOPLE, "households", "people_per_household", "sex_ratio"]
    return _publish(
        spark, data_dir, work_dir, run_date, "household_population", report, sources, ["population_tbl", "C1", "C1_NM"], values
    )


def population_change_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Each area's yearly population change beside births, deaths and migration, with the unexplained rest."""
    report = measures.population_change(cells(spark, data_dir), tables.areas(spark, data_dir), PEOPLE["population"], FLOWS)
    sources = {"population": {"population": PEOPLE["population"]}, "flows": FLOWS}
    values = ["population", *FLOWS, "change", "natural", "migration", "unexplained"]
    return _publish(spark, data_dir, work_dir, run_date, "population_change", report, sources, ["TBL_ID", "C1", "C1_NM"], values)
