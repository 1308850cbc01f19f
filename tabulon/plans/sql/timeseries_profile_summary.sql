WITH /*CURRENT_CELLS*/,
sex_tables AS (
  SELECT TBL_ID FROM cells GROUP BY TBL_ID
  HAVING bool_or(C2_NM = '계') AND bool_or(C2_NM = '남자') AND bool_or(C2_NM = '여자')
),
c AS (
  SELECT x.* FROM cells x JOIN sex_tables s ON x.TBL_ID = s.TBL_ID
  WHERE x.C1 = '00' AND x.C3 IS NULL
),
g AS (
  SELECT TBL_ID, ITM_ID,
    arg_min_null(value, (C2 IS NULL, coalesce(C2, ''))) FILTER (WHERE C2_NM = '계' AND PRD_DE = '2020') AS y2020,
    arg_min_null(value, (C2 IS NULL, coalesce(C2, ''))) FILTER (WHERE C2_NM = '계' AND PRD_DE = '2021') AS y2021,
    arg_min_null(value, (C2 IS NULL, coalesce(C2, ''))) FILTER (WHERE C2_NM = '계' AND PRD_DE = '2022') AS y2022,
    arg_min_null(value, (C2 IS NULL, coalesce(C2, ''))) FILTER (WHERE C2_NM = '계' AND PRD_DE = '2023') AS y2023,
    arg_min_null(value, (C2 IS NULL, coalesce(C2, ''))) FILTER (WHERE C2_NM = '계' AND PRD_DE = '2024') AS y2024,
    arg_min_null(value, (C2 IS NULL, coalesce(C2, ''))) FILTER (WHERE C2_NM = '남자' AND PRD_DE = '2024') AS male,
    arg_min_null(value, (C2 IS NULL, coalesce(C2, ''))) FILTER (WHERE C2_NM = '여자' AND PRD_DE = '2024') AS female
  FROM c
  GROUP BY TBL_ID, ITM_ID
)
SELECT TBL_ID, ITM_ID, y2020, y2021, y2022, y2023, y2024,
  ROUND_HALF_EVEN(CASE WHEN female <> 0 THEN male * 100.0 / female END, 1) AS ratio,
  CASE WHEN y2020 > 0 AND y2024 > 0 THEN ROUND_HALF_EVEN((pow(y2024 / y2020, 1.0 / 4) - 1) * 100, 1) END AS cagr
FROM g
