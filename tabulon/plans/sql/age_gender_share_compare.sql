WITH /*CURRENT_CELLS*/,
sex_tables AS (
  SELECT TBL_ID FROM cells GROUP BY TBL_ID
  HAVING bool_or(C2_NM = '계') AND bool_or(C2_NM = '남자') AND bool_or(C2_NM = '여자')
),
c0 AS (SELECT x.* FROM cells x JOIN sex_tables s ON x.TBL_ID = s.TBL_ID),
c1 AS (
  SELECT * FROM c0
  WHERE TBL_ID IN (SELECT TBL_ID FROM c0 WHERE C3 IS NOT NULL) AND C1 = '00'
),
first_item AS (SELECT TBL_ID, min(ITM_ID) AS ITM_ID FROM c1 GROUP BY TBL_ID),
c AS (
  SELECT c1.* FROM c1 JOIN first_item f ON c1.TBL_ID = f.TBL_ID AND c1.ITM_ID = f.ITM_ID
  WHERE c1.C3 IS NOT NULL
),
g AS (
  SELECT TBL_ID, C3,
    arg_min_null(value, (C2 IS NULL, coalesce(C2, ''))) FILTER (WHERE PRD_DE = '2020' AND C2_NM = '계') AS pop_2020,
    arg_min_null(value, (C2 IS NULL, coalesce(C2, ''))) FILTER (WHERE PRD_DE = '2020' AND C2_NM = '남자') AS m2020,
    arg_min_null(value, (C2 IS NULL, coalesce(C2, ''))) FILTER (WHERE PRD_DE = '2020' AND C2_NM = '여자') AS f2020,
    arg_min_null(value, (C2 IS NULL, coalesce(C2, ''))) FILTER (WHERE PRD_DE = '2024' AND C2_NM = '계') AS pop_2024,
    arg_min_null(value, (C2 IS NULL, coalesce(C2, ''))) FILTER (WHERE PRD_DE = '2024' AND C2_NM = '남자') AS m2024,
    arg_min_null(value, (C2 IS NULL, coalesce(C2, ''))) FILTER (WHERE PRD_DE = '2024' AND C2_NM = '여자') AS f2024
  FROM c
  GROUP BY TBL_ID, C3
),
w AS (
  SELECT *,
    max(CASE WHEN C3 = '000' THEN pop_2020 END) OVER (PARTITION BY TBL_ID) AS base2020,
    max(CASE WHEN C3 = '000' THEN pop_2024 END) OVER (PARTITION BY TBL_ID) AS base2024
  FROM g
)
SELECT TBL_ID, C3,
  pop_2020, ROUND_HALF_EVEN(CASE WHEN f2020 <> 0 THEN m2020 * 100.0 / f2020 END, 1) AS ratio_2020,
  ROUND_HALF_EVEN(CASE WHEN base2020 <> 0 THEN pop_2020 * 100.0 / base2020 END, 1) AS share_2020,
  pop_2024, ROUND_HALF_EVEN(CASE WHEN f2024 <> 0 THEN m2024 * 100.0 / f2024 END, 1) AS ratio_2024,
  ROUND_HALF_EVEN(CASE WHEN base2024 <> 0 THEN pop_2024 * 100.0 / base2024 END, 1) AS share_2024,
  CASE WHEN pop_2020 > 0 AND pop_2024 > 0 THEN ROUND_HALF_EVEN((pow(pop_2024 / pop_2020, 1.0 / 4) - 1) * 100, 1) END AS cagr
FROM w
