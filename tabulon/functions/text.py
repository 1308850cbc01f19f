"""Text cleaning for codes and member names.

White space is every character that Unicode calls so (tabs, U+3000, no-break spaces), which
plain ``trim`` leaves. In Java regular expressions that is \\s with the (?U) flag. Codes and
periods are cleaned in every landed record, so their ends are trimmed without an expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL."""
    c = _col(c)
    last = F.substring(c, -1, 1)
    # Most codes and periods begin and end with a visible ASCII character, which is quick to tell.
    clean = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(clean, c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def clean_code(c) -> Column:
    """Classification code as a key: apostrophes removed, white space trimmed."""
    return trim_ws(F.replace(_col(c), F.lit("'"), F.lit("")))


def collapse_spaces(c) -> Column:
    """Trimmed text with every inner run of white space turned into one space."""
    return F.regexp_replace(trim_ws(c), r"(?U)\s+", " ")


def clean_name(c) -> Column:
    """Display name: trimmed, inner white-space runs kept as one space."""
    return collapse_spaces(c)


def drop_space_runs(c) -> Column:
    """Trimmed text with runs of two or more white-space characters deleted."""
    return F.regexp_replace(trim_ws(c), r"(?U)\s{2,}", "")
