"""Age-band labels mapped to ten-year bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.functions.text import trim_ws, _col

# Labels of the all-ages row; all of them become TOTAL_BAND.
TOTAL_LABELS = ("계", "총계", "합계")
TOTAL_BAND = "계"
YOUNGEST_BAND = "9세 이하"   # first number 9 or less
OLDEST_BAND = "100세 이상"   # first number 100 or more


def _first_number(label: Column) -> Column:
    digits = F.regexp_extract(label, r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def age_band(c) -> Column:
    """Ten-year band of an age label; NULL when the label carries no number."""
    t = trim_ws(c)
    n = _first_number(t)
    decade = F.floor(n / 10).cast("int") * 10
    return (
        F.when(t.isin(*TOTAL_LABELS), F.lit(TOTAL_BAND))
        .when(n.isNull(), F.lit(None).cast("string"))
        .when(n <= 9, F.lit(YOUNGEST_BAND))
        .when(n >= 100, F.lit(OLDEST_BAND))
        .otherwise(F.concat(decade.cast("string"), F.lit("-"), (decade + 9).cast("string"), F.lit("세")))
    )


def is_five_year_band(c) -> Column:
    """Whether a label is a closed band of five years, such as ``5 - 9세``."""
    first, last = (F.regexp_extract(trim_ws(c), r"^([0-9]+)\s*[-~]\s*([0-9]+)세?$", i).try_cast("int") for i in (1, 2))
    return F.coalesce(last - first == 4, F.lit(False))


def age_band_order(c) -> Column:
    """Sort key of a band label: 0 for the total, then 1 (youngest) to 11 (oldest)."""
    t = _col(c)
    n = _first_number(t)
    return (
        F.when(t == TOTAL_BAND, F.lit(0))
        .when(n.isNull(), F.lit(None).cast("int"))
        .when(n <= 9, F.lit(1))
        .when(n >= 100, F.lit(11))
        .otherwise((F.floor(n / 10) + 1).cast("int"))
    )
