WITH /*CURRENT_CELLS*/,
a AS (
  SELECT * FROM cells
  WHERE PRD_SE = 'Y' AND ITM_ID IN ('T1', 'T2')
    AND (C2 IS NULL OR C2 IN ('0', '00', '000')) AND (C3 IS NULL OR C3 IN ('0', '00', '000'))
),
g AS (
  SELECT TBL_ID, C1, C1_NM, PRD_DE,
    arg_min(value, (loaded_at, request_seq, rec_pos)) FILTER (WHERE ITM_ID = 'T1' AND value IS NOT NULL) AS pop,
    arg_min(value, (loaded_at, request_seq, rec_pos)) FILTER (WHERE ITM_ID = 'T2' AND value IS NOT NULL) AS hh
  FROM a
  GROUP BY TBL_ID, C1, C1_NM, PRD_DE
)
SELECT TBL_ID, C1, C1_NM, PRD_DE, pop, hh, ROUND_HALF_EVEN(CASE WHEN hh <> 0 THEN pop / hh END, 2) AS per_hh
FROM g
