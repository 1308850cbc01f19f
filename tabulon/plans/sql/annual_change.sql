WITH /*CURRENT_CELLS*/,
e AS (
  SELECT TBL_ID, ITM_ID, C1, C2, C3,
    max(value) FILTER (WHERE PRD_DE = '2020') AS s,
    max(value) FILTER (WHERE PRD_DE = '2024') AS e
  FROM cells WHERE PRD_SE = 'Y'
  GROUP BY ALL
)
SELECT *, ROUND_HALF_EVEN((e - s) / 4.0, 2) AS annual_change
FROM e
