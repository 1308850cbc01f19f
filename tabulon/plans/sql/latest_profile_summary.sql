WITH /*CURRENT_CELLS*/,
sex_tables AS (
  SELECT TBL_ID, min(ITM_ID) AS first_item FROM cells GROUP BY TBL_ID
  HAVING bool_or(C2_NM = '계') AND bool_or(C2_NM = '남자') AND bool_or(C2_NM = '여자')
),
c AS (
  SELECT x.*, s.first_item FROM cells x JOIN sex_tables s ON x.TBL_ID = s.TBL_ID
  WHERE x.C1 = '00' AND x.C3 IS NULL AND x.PRD_DE = '2024'
),
g AS (
  SELECT TBL_ID, ITM_ID, first_item,
    arg_min_null(value, (C2 IS NULL, coalesce(C2, ''))) FILTER (WHERE C2_NM = '계') AS total,
    arg_min_null(value, (C2 IS NULL, coalesce(C2, ''))) FILTER (WHERE C2_NM = '남자') AS male,
    arg_min_null(value, (C2 IS NULL, coalesce(C2, ''))) FILTER (WHERE C2_NM = '여자') AS female
  FROM c
  GROUP BY TBL_ID, ITM_ID, first_item
),
w AS (SELECT *, max(CASE WHEN ITM_ID = first_item THEN total END) OVER (PARTITION BY TBL_ID) AS base FROM g)
SELECT TBL_ID, ITM_ID, total,
  ROUND_HALF_EVEN(CASE WHEN base <> 0 THEN total * 100.0 / base END, 1) AS share,
  male, female,
  ROUND_HALF_EVEN(CASE WHEN female <> 0 THEN male * 100.0 / female END, 1) AS ratio
FROM w
