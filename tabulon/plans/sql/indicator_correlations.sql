WITH /*CURRENT_CELLS*/,
vals AS (
  SELECT PRD_DE, TBL_ID, ITM_ID, C1, arg_min(value, (C2 IS NOT NULL, C2, C3 IS NOT NULL, C3)) AS v
  FROM cells
  WHERE PRD_SE = 'Y' AND value IS NOT NULL AND C1 IN (SELECT code FROM areas WHERE level = 1)
    AND (C2 IS NULL OR C2 IN ('0', '00', '000')) AND (C3 IS NULL OR C3 IN ('0', '00', '000'))
  GROUP BY ALL
)
SELECT a.PRD_DE, a.TBL_ID AS tbl_a, a.ITM_ID AS item_a, b.TBL_ID AS tbl_b, b.ITM_ID AS item_b, count(*) AS n,
  CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN ROUND_HALF_EVEN(corr(a.v, b.v), 4) END AS r
FROM vals a JOIN vals b ON a.PRD_DE = b.PRD_DE AND a.C1 = b.C1 AND (a.TBL_ID, a.ITM_ID) < (b.TBL_ID, b.ITM_ID)
GROUP BY ALL HAVING count(*) >= 3
