"""Builders for small observation and cell tables used by the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

OBS_SCHEMA = (
    "request_seq bigint, rec_pos int, ORG_ID string, TBL_ID string, PRD_SE string, PRD_DE string, "
    "C1 string, C1_NM string, C2 string, C2_NM string, C3 string, C3_NM string, ITM_ID string, ITM_NM string, "
    "UNIT_NM string, DT string, LST_CHN_DE string, loaded_at timestamp"
)
BASE_TIME = datetime(2025, 1, 1)


def obs_row(seq, pos, tbl, prd, c1, dt, *, se="Y", c1_nm=None, c2=None, c2_nm=None, c3=None, c3_nm=None,
            item="T1", item_nm="인구(명)", minutes=0):
    return (seq, pos, "101", tbl, se, prd, c1, c1_nm or c1, c2, c2_nm, c3, c3_nm, item, item_nm, "명", dt,
            "2025-01-01", BASE_TIME + timedelta(minutes=minutes))


def observations(spark, rows):
    return spark.createDataFrame(rows, OBS_SCHEMA)


def before_shuffle(df) -> str:
    """The steps of the physical plan that work on rows as they are read, before any shuffle."""
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]
