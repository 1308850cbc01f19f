"""Shared inputs of the plans."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.cell_table import CellTable, current_cells_with_history
from tabulon.operators.joins import broadcast_if_small
from tabulon.operators.reshape import area_cells, first_by, nulls_last_key
from tabulon.session import shared_root
from tabulon.sources import tables
from tabulon.sources.store import exists

REPORT_YEARS = (2020, 2021, 2022, 2023, 2024)
# Bumped whenever the layout or the rules of the built cell table change, so an
# older build is never read by newer code.
CELLS_FORMAT = "cells-v4"
BUILD_SCHEMA = "digest STRING, table STRING, files STRING"
NATIONAL = "00"
MALE, FEMALE, BOTH = "남자", "여자", "계"
FIVE_YEAR_MARKER = "20 - 24세"
# Subtotal sets of areas used by the yearly area reports.
AREA_SETS = ("metro", "cities", "provinces")


def cell_table(spark: SparkSession, data_dir: str) -> CellTable:
    """The stored cell table of the landed observations, brought up to date first.

    The table lies under the shared folder named by spark.checkpoint.dir, with a log of
    the file listings it was built for. If the listing is in the log, that table is used
    as it is. If files have only been added since the last build, a branch of its table
    takes in those files, so the work follows what is new. A file that changed or went
    away may have held the newest row of a cell, so then all files are merged afresh.
    """
    source = tables.table_path(data_dir, "observations")
    home = f"{shared_root(spark)}/tabulon/{CELLS_FORMAT}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"
    digest, log = tables.fingerprint(spark, source), f"{home}/builds"
    last = None
    if exists(spark, log, BUILD_SCHEMA):
        builds = spark.read.schema(BUILD_SCHEMA).json(log)
        this_one, written = F.col("digest") == digest, F.col("_metadata.file_modification_time")
        last = builds.orderBy(F.desc(this_one), F.desc(written), "table").first()
        if last and last.digest == digest:
            return CellTable(spark, last.table)
    build = f"{home}/{uuid.uuid4().hex[:12]}"
    files, table, added = tables.landed_files(spark, source), CellTable(spark, f"{build}/cells"), None
    if last:
        known = spark.read.parquet(last.files)
        if known.join(files, "entry", "left_anti").isEmpty():
            added = [r.path for r in files.join(known, "entry", "left_anti").select("path").collect()]
    if added:
        table = CellTable(spark, last.table).branch(f"{build}/cells")
        table.merge(tables.spread_records(spark.read.option("basePath", source).parquet(*added)), digest)
    else:
        table.merge(tables.observations(spark, data_dir), digest)
    table_traits(table.current_cells()).coalesce(1).write.parquet(f"{build}/traits")
    files.coalesce(1).write.parquet(f"{build}/files")
    entry = spark.createDataFrame([(digest, f"{build}/cells", f"{build}/files")], BUILD_SCHEMA)
    entry.coalesce(1).write.mode("append").json(log)
    return table


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells of the landed observations, from the stored cell table.

    Besides the current row, each cell carries ``first_loaded`` and ``revised``, which the
    freshness and late-arrival reports read. Nearly every report starts here. Reading the
    stored table also cuts lineage, so a lost executor never repeats the merge. Without a
    shared folder the cells are computed in place.
    """
    try:
        shared_root(spark)
    except RuntimeError:
        return current_cells_with_history(tables.observations(spark, data_dir))
    return cell_table(spark, data_dir).current_cells()


def table_traits(c: DataFrame) -> DataFrame:
    """A row per table and frequency: its first item, and whether any of its cells has certain members.

    Spark sorts the rows of a group to find its smallest text. Cells are therefore reduced to
    their items first, which needs only a small hash table in each task.
    """
    has = {
        "has_c2": F.col("C2").isNotNull(),
        "has_c3": F.col("C3").isNotNull(),
        "has_both": F.col("C2_NM") == BOTH,
        "has_male": F.col("C2_NM") == MALE,
        "has_female": F.col("C2_NM") == FEMALE,
        "has_five_year_ages": F.col("C2_NM") == FIVE_YEAR_MARKER,
        "has_ages": F.col("C2_NM").endswith("세"),
    }
    items = c.groupBy("TBL_ID", "PRD_SE", "ITM_ID").agg(*[F.max(cond).alias(name) for name, cond in has.items()])
    found = [F.coalesce(F.max(name), F.lit(False)).alias(name) for name in has]
    return items.groupBy("TBL_ID", "PRD_SE").agg(F.min("ITM_ID").alias("first_item"), *found)


def cells_of_tables(spark: SparkSession, data_dir: str, *traits: str, frequency: str | None = None) -> DataFrame:
    """Current cells, with ``first_item``, of the tables that have all the given traits.

    The traits were noted when the cell table was built, so the cells are scanned once and
    filtered where they are read. ``frequency`` restricts cells and traits to that PRD_SE.
    """
    try:
        shared_root(spark)
    except RuntimeError:
        c = current_cells_with_history(tables.observations(spark, data_dir))
        noted = table_traits(c)
    else:
        table = cell_table(spark, data_dir)
        c, noted = table.current_cells(), spark.read.parquet(f"{table.store.path.rsplit('/', 1)[0]}/traits")
    if frequency:
        c, noted = c.where(F.col("PRD_SE") == frequency), noted.where(F.col("PRD_SE") == frequency)
    each = noted.groupBy("TBL_ID").agg(F.min("first_item").alias("first_item"), *[F.max(t).alias(t) for t in traits])
    for trait in traits:
        each = each.where(trait)
    return c.join(broadcast_if_small(each.select("TBL_ID", "first_item")), "TBL_ID")


def yearly(c: DataFrame) -> DataFrame:
    return c.where(F.col("PRD_SE") == "Y")


def area_values(c: DataFrame, skip_nulls: bool = True) -> DataFrame:
    """One value per (TBL_ID, ITM_ID, C1, PRD_DE) from area cells of yearly tables.

    Among several qualifying cells the smallest (C2, C3) wins, NULLs last; with
    ``skip_nulls`` the first one holding a value.
    """
    a = area_cells(yearly(c))
    return a.groupBy("TBL_ID", "ITM_ID", "C1", "PRD_DE").agg(
        first_by("value", nulls_last_key("C2", "C3"), None, skip_nulls).alias("value"),
        F.max(F.col("ITM_NM")).alias("ITM_NM"),
    )
