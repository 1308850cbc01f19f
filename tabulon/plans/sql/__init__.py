"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each ``<query>.sql`` file computes what the plan of the same name computes, over
the landed tables registered as views under their names. Files may start from
the shared current-cell definition by writing the marker ``/*CURRENT_CELLS*/``
as the first common table expression, and write ``ROUND_HALF_EVEN(x, d)`` for
rounding that matches the library's.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
MARKER = "/*CURRENT_CELLS*/"

# Unicode white space at the edges of a text, as RE2 classes.
_WS = r"[\s\pZ\x{85}\x0B]"

# Current value per cell: codes without apostrophes and edge white space, period
# trimmed, latest (loaded_at, request_seq, rec_pos) row wins; names trimmed with
# inner white-space runs as one space; value is a plain signed decimal or NULL.
CURRENT_CELLS_CTE = f"""
keyed AS (
  SELECT o.*,
    regexp_replace(replace(o.C1, '''', ''), '^{_WS}+|{_WS}+$', '', 'g') AS k1,
    regexp_replace(replace(o.C2, '''', ''), '^{_WS}+|{_WS}+$', '', 'g') AS k2,
    regexp_replace(replace(o.C3, '''', ''), '^{_WS}+|{_WS}+$', '', 'g') AS k3,
    regexp_replace(o.PRD_DE, '^{_WS}+|{_WS}+$', '', 'g') AS kp
  FROM observations o
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY TBL_ID, ITM_ID, k1, k2, k3, kp
    ORDER BY loaded_at DESC, request_seq DESC, rec_pos DESC) AS rn
  FROM keyed
),
cells AS (
  SELECT TBL_ID, ITM_ID, k1 AS C1, k2 AS C2, k3 AS C3, kp AS PRD_DE,
    regexp_replace(regexp_replace(C1_NM, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g') AS C1_NM,
    regexp_replace(regexp_replace(C2_NM, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g') AS C2_NM,
    regexp_replace(regexp_replace(C3_NM, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g') AS C3_NM,
    regexp_replace(regexp_replace(ITM_NM, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g') AS ITM_NM,
    DT,
    CASE WHEN regexp_full_match(regexp_replace(DT, '^{_WS}+|{_WS}+$', '', 'g'), '-?[0-9]+(\\.[0-9]+)?')
         THEN CAST(regexp_replace(DT, '^{_WS}+|{_WS}+$', '', 'g') AS DOUBLE) END AS value,
    LST_CHN_DE, loaded_at, request_seq, rec_pos, PRD_SE
  FROM ranked WHERE rn = 1
)"""


ROUND_MACRO = "ROUND_HALF_EVEN("
_SPLIT = 134217729.0  # 2**27 + 1


def _round_half_even(x: str, digits: int) -> str:
    """SQL for half-to-even rounding of a double on its exact binary value.

    When x * 10^d lands exactly on .5, the sign of the product's exact rounding
    error (Dekker's TwoProduct) decides the direction; -0.0 becomes 0.0.
    """
    p = float(10 ** digits)
    cp = p * _SPLIT
    ph = cp - (cp - p)
    pl = p - ph
    x = f"CAST(({x}) AS DOUBLE)"
    y = f"({x} * {p!r})"
    cx = f"({x} * {_SPLIT!r})"
    xh = f"({cx} - ({cx} - {x}))"
    xl = f"({x} - {xh})"
    err = f"((({xh} * {ph!r} - {y}) + {xh} * {pl!r} + {xl} * {ph!r}) + {xl} * {pl!r})"
    return (
        f"(CASE WHEN {x} IS NULL OR isnan({x}) THEN NULL ELSE "
        f"(CASE WHEN {y} - floor({y}) <> 0.5 THEN round_even({y}, 0) "
        f"WHEN {err} > 0 THEN floor({y}) + 1 WHEN {err} < 0 THEN floor({y}) "
        f"ELSE round_even({y}, 0) END) / {p!r} + 0.0 END)"
    )


def _expand_rounding(text: str) -> str:
    out = []
    i = 0
    while True:
        j = text.find(ROUND_MACRO, i)
        if j < 0:
            out.append(text[i:])
            return "".join(out)
        out.append(text[i:j])
        k = j + len(ROUND_MACRO)
        depth, comma = 1, -1
        while depth:
            ch = text[k]
            if ch == "(":
                depth += 1
            elif ch == ")":
                depth -= 1
            elif ch == "," and depth == 1:
                comma = k
            k += 1
        inner = _expand_rounding(text[j + len(ROUND_MACRO):comma])
        digits = int(text[comma + 1:k - 1])
        out.append(_round_half_even(inner, digits))
        i = k


def _expand(text: str) -> str:
    return _expand_rounding(text.replace(MARKER, CURRENT_CELLS_CTE.strip()))


def oracle_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    return {p.stem: _expand(p.read_text(encoding="utf-8")) for p in sorted(_HERE.glob("*.sql"))}
