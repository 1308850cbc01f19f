"""Numeric parsing, exact rounding and indicator formulas."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.functions.text import trim_ws, _col

# A measure text is numeric only when it is an optional minus, ASCII digits and an
# optional point followed by digits; everything else ('-', 'x', '1,234', 'NaN',
# 'Inf', '1e3', full-width digits) reads as NULL.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"

_SPLIT = 134217729.0  # 2**27 + 1, Veltkamp splitting constant for doubles


def parse_value(c) -> Column:
    """Numeric reading of a raw value text, NULL when it is not a plain decimal."""
    t = trim_ws(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def _two_product_error(x: Column, p: float) -> Column:
    """Exact rounding error of the double product x * p (Dekker's TwoProduct).

    p must be a small power of ten, so that it splits exactly.
    """
    y = x * F.lit(p)
    cx = x * F.lit(_SPLIT)
    xh = cx - (cx - x)
    xl = x - xh
    cp = p * _SPLIT
    ph = cp - (cp - p)
    pl = p - ph
    return ((xh * F.lit(ph) - y) + xh * F.lit(pl) + xl * F.lit(ph)) + xl * F.lit(pl)


def round_half_even(c, digits: int) -> Column:
    """Round to ``digits`` places, half-to-even on the exact binary value.

    ``rint(x * 10^d)`` alone misjudges near-ties because the product is itself
    rounded; when the product lands exactly on .5 the sign of its exact error
    term decides the direction. -0.0 comes out as 0.0.
    """
    x = _col(c)
    p = float(10 ** digits)
    y = x * F.lit(p)
    fl = F.floor(y).cast("double")
    tie = (y - fl) == F.lit(0.5)
    err = _two_product_error(x, p)
    r = (
        F.when(~tie, F.rint(y))
        .when(err > 0, fl + 1.0)
        .when(err < 0, fl)
        .otherwise(F.rint(y))
    )
    return F.when(x.isNotNull() & ~F.isnan(x), r / F.lit(p) + F.lit(0.0))


def safe_ratio(num, den) -> Column:
    """num / den, NULL when either side is NULL or den is 0."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n / d)


def cagr_pct(start, end, years) -> Column:
    """Compound annual growth in percent (unrounded); NULL unless both ends > 0."""
    s, e = _col(start), _col(end)
    n = years if isinstance(years, Column) else F.lit(float(years))
    return F.when((s > 0) & (e > 0), (F.pow(e / s, F.lit(1.0) / n) - 1.0) * 100.0)


def pct_change(start, end) -> Column:
    """(end / start - 1) * 100 (unrounded); NULL when start is 0 or either is NULL."""
    s, e = _col(start), _col(end)
    return F.when(s != 0, (e / s - 1.0) * 100.0)
