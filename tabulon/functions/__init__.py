"""Column expressions shared by operators; all are built-in Spark functions."""

from tabulon.functions.text import clean_code, clean_name, collapse_spaces, trim_ws, drop_space_runs
from tabulon.functions.numbers import parse_value, round_half_even, safe_ratio, cagr_pct, pct_change
from tabulon.functions.ages import age_band, age_band_order, is_five_year_band

__all__ = [
    "clean_code",
    "clean_name",
    "collapse_spaces",
    "trim_ws",
    "drop_space_runs",
    "parse_value",
    "round_half_even",
    "safe_ratio",
    "cagr_pct",
    "pct_change",
    "age_band",
    "age_band_order",
    "is_five_year_band",
]
