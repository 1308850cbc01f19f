"""Cells: merging landed records into one current value per cell.

A cell is (TBL_ID, ITM_ID, C1, C2, C3, PRD_DE) with the codes trimmed of Unicode
white space and apostrophes and the period trimmed. The same cell is landed by many
requests, sometimes revised; the row with the latest (loaded_at, request_seq,
rec_pos) is the current one.

Every reduction here is a ``max``/``min`` over a struct whose leading fields are the
load order. Those aggregates are associative, so merging batches in any order gives
the same table as one run.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions import clean_code, clean_name, parse_value, trim_ws

CELL_KEY = ["TBL_ID", "ITM_ID", "C1", "C2", "C3", "PRD_DE"]
SERIES_KEY = ["TBL_ID", "ITM_ID", "C1", "C2", "C3"]
LOAD_ORDER = ["loaded_at", "request_seq", "rec_pos"]
# Fields carried from the winning record of a cell.
CARRIED = ["DT", "C1_NM", "C2_NM", "C3_NM", "ITM_NM", "UNIT_NM", "LST_CHN_DE", "PRD_SE", "ORG_ID"]

# A task sorts or hashes its rows, which takes some 400 bytes of memory for each.
ROWS_PER_TASK = 1_000_000

CURRENT_COLUMNS = [
    "TBL_ID", "ITM_ID", "C1", "C2", "C3", "PRD_DE",
    "C1_NM", "C2_NM", "C3_NM", "ITM_NM", "DT", "value", "LST_CHN_DE", "loaded_at", "request_seq",
]


def keyed(obs: DataFrame) -> DataFrame:
    """Observation rows with the cell key cleaned (other columns untouched)."""
    return obs.withColumns(
        {
            "C1": clean_code("C1"),
            "C2": clean_code("C2"),
            "C3": clean_code("C3"),
            "PRD_DE": trim_ws("PRD_DE"),
        }
    )


def dealt(rows: DataFrame, *keys: str, count: int | None = None) -> DataFrame:
    """Rows shuffled by ``keys`` into as many tasks as bring each about ``ROWS_PER_TASK`` rows.

    With a fixed number of tasks the memory of each would grow with the table. ``count`` saves
    counting the rows, which otherwise is a small job over a column-pruned scan.
    """
    count = rows.count() if count is None else count
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, ceil(count / ROWS_PER_TASK))
    return rows.repartition(tasks, *keys)


def dealt_by_series(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Keyed rows shuffled by series, so that aggregating their cells needs no other shuffle.

    An aggregate over structs sorts its input. Ahead of the shuffle that would be all rows of
    a file split, and records compress so well that a split holds many millions. Periods of a
    series stay together, which keeps the shuffled rows small.
    """
    return dealt(rows, *SERIES_KEY, count=count)


def dedupe_records(obs: DataFrame) -> DataFrame:
    """Drop records landed twice: each distinct row once, differing rows all kept.

    Copies share their request, so rows are dealt by it, sorted once and compared with their
    neighbours; a hash table of whole rows would take twice the memory.
    """
    copies = Window.partitionBy(*obs.columns).orderBy("rec_pos")
    numbered = obs.repartition("request_seq").withColumn("copy", F.row_number().over(copies))
    return numbered.where("copy = 1").drop("copy")


def _latest_per_cell(rows: DataFrame) -> DataFrame:
    """One row per cell: the struct max over (load order, carried fields)."""
    cols = [c for c in LOAD_ORDER + CARRIED if c in rows.columns]
    w = F.max(F.struct(*[F.col(c) for c in cols])).alias("w")
    return dealt_by_series(rows).groupBy(*CELL_KEY).agg(w).select(*CELL_KEY, *[F.col("w")[c].alias(c) for c in cols])


def finish_cells(latest: DataFrame) -> DataFrame:
    """Cells with cleaned names and a numeric value, from the latest row of each."""
    return latest.withColumns(
        {
            "C1_NM": clean_name("C1_NM"),
            "C2_NM": clean_name("C2_NM"),
            "C3_NM": clean_name("C3_NM"),
            "ITM_NM": clean_name("ITM_NM"),
            "value": parse_value("DT"),
        }
    )


def current_cells(obs: DataFrame) -> DataFrame:
    """Current value per cell, with cleaned names, numeric value and frequency.

    Output columns: the cell key, C1_NM..C3_NM, ITM_NM, UNIT_NM, DT, value,
    LST_CHN_DE, PRD_SE, ORG_ID, loaded_at, request_seq, rec_pos.
    """
    return finish_cells(_latest_per_cell(keyed(obs)))


def current_cell_values(obs: DataFrame) -> DataFrame:
    """The published cell table: one row per cell, the latest revision winning."""
    return current_cells(obs).select(*CURRENT_COLUMNS)


def merge_cell_rows(rows: DataFrame) -> DataFrame:
    """The published cell table from rows that are already keyed, such as the
    latest rows per cell of several batches; the latest load order wins."""
    return finish_cells(_latest_per_cell(rows)).select(*CURRENT_COLUMNS)


def first_per_key(obs: DataFrame) -> DataFrame:
    """Per cell, the first non-NULL value and the first row's value in load order.

    Exact copies do not change either answer, so no separate de-duplication pass
    is needed.
    """
    k = dealt_by_series(keyed(obs)).withColumn("value", parse_value("DT"))
    order = [F.col(c) for c in LOAD_ORDER]
    first_valued = F.min(F.when(F.col("value").isNotNull(), F.struct(*order, F.col("value"))))
    first_row = F.min(F.struct(*order, F.col("value")))
    return k.groupBy(*CELL_KEY).agg(
        first_valued["value"].alias("first_value"),
        first_row["value"].alias("first_row_value"),
    )


def revision_history(obs: DataFrame) -> DataFrame:
    """Cells whose value text changed, with version count and first and last texts.

    Two aggregation levels: per (cell, DT text) and then per cell, so the number of
    distinct texts (NULL being one) is a plain count and never a collected set.
    """
    k = dealt_by_series(keyed(obs))
    order = [F.col(c) for c in LOAD_ORDER]
    per_text = k.groupBy(*CELL_KEY, "DT").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(*order)).alias("lo"),
        F.max(F.struct(*order)).alias("hi"),
    )
    per_cell = per_text.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("n").alias("rows"),
        F.min(F.struct(F.col("lo"), F.col("DT"))).alias("first"),
        F.max(F.struct(F.col("hi"), F.col("DT"))).alias("last"),
    )
    return per_cell.where(F.col("versions") >= 2).select(
        *CELL_KEY,
        F.col("versions").cast("bigint").alias("versions"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("first.DT").alias("first_dt"),
        F.col("last.DT").alias("last_dt"),
        F.col("first.lo.loaded_at").alias("first_loaded"),
        F.col("last.hi.loaded_at").alias("last_loaded"),
    )


def cell_versions(obs: DataFrame) -> DataFrame:
    """Every value a cell has had, with the time span in which it was current.

    Of rows loaded at one time the last in load order counts. A version is a run of rows with
    the same DT, NULL included; a value that returns later is a new version. The state at a
    time t is that of the versions with valid_from <= t and valid_to NULL or later than t.
    Rows are dealt by cell once, and every step after that stays within the cell.
    """
    rows = keyed(obs).select(*CELL_KEY, *LOAD_ORDER, "DT").repartition(*CELL_KEY)
    loads = rows.groupBy(*CELL_KEY, "loaded_at").agg(F.max(F.struct("request_seq", "rec_pos", "DT"))["DT"].alias("DT"))
    order = Window.partitionBy(*CELL_KEY).orderBy("loaded_at")
    starts = (F.row_number().over(order) == 1) | ~F.col("DT").eqNullSafe(F.lag("DT").over(order))
    return loads.withColumn("starts", starts).where("starts").select(
        *CELL_KEY,
        F.row_number().over(order).alias("version"),
        "DT",
        parse_value("DT").alias("value"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(order).alias("valid_to"),
    )
