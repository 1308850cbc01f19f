WITH /*CURRENT_CELLS*/,
area AS (
  SELECT TBL_ID, ITM_ID, C1, PRD_DE,
    arg_min(value, (C2 IS NULL, coalesce(C2, ''), C3 IS NULL, coalesce(C3, ''))) FILTER (WHERE value IS NOT NULL) AS value
  FROM cells
  WHERE PRD_SE = 'Y' AND (C2 IS NULL OR C2 IN ('0', '00', '000')) AND (C3 IS NULL OR C3 IN ('0', '00', '000'))
  GROUP BY ALL
),
wide AS (
  SELECT TBL_ID, ITM_ID, C1,
    max(value) FILTER (WHERE PRD_DE = '2020') AS y2020,
    max(value) FILTER (WHERE PRD_DE = '2024') AS y2024
  FROM area
  GROUP BY ALL
),
growth AS (
  SELECT TBL_ID, ITM_ID, C1,
    CASE WHEN y2020 > 0 AND y2024 > 0 THEN ROUND_HALF_EVEN((pow(y2024 / y2020, 1.0 / 4) - 1) * 100, 1) END AS cagr
  FROM wide
  WHERE C1 <> '00'
),
top AS (
  SELECT *, CAST(rank() OVER (PARTITION BY TBL_ID, ITM_ID ORDER BY cagr DESC) AS INT) AS pos
  FROM growth
  WHERE cagr IS NOT NULL
)
SELECT TBL_ID, ITM_ID, C1, cagr, pos FROM top WHERE pos <= 5
