WITH /*CURRENT_CELLS*/,
e AS (
  SELECT TBL_ID, ITM_ID, C1, C2, C3,
    max(value) FILTER (WHERE PRD_DE = '2020') AS s,
    max(value) FILTER (WHERE PRD_DE = '2024') AS e
  FROM cells WHERE PRD_SE = 'Y'
  GROUP BY ALL
)
SELECT *, CASE WHEN s > 0 AND e > 0 THEN ROUND_HALF_EVEN((pow(e / s, 1.0 / 4) - 1) * 100, 1) END AS cagr
FROM e
