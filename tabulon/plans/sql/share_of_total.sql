WITH /*CURRENT_CELLS*/,
t AS (
  SELECT *, max(CASE WHEN C1 = '00' THEN value END) OVER (PARTITION BY TBL_ID, ITM_ID, C2, C3, PRD_DE) AS total
  FROM cells
)
SELECT TBL_ID, ITM_ID, C1, C2, C3, PRD_DE, value, total,
  CASE WHEN value IS NOT NULL AND total <> 0 THEN ROUND_HALF_EVEN(value * 100.0 / total, 1) END AS share
FROM t WHERE C1 <> '00' OR C1 IS NULL
