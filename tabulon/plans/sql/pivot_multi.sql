WITH /*CURRENT_CELLS*/,
y AS (SELECT * FROM cells WHERE PRD_SE = 'Y'),
sex_tables AS (
  SELECT TBL_ID FROM y GROUP BY TBL_ID
  HAVING bool_or(C2_NM = '계') AND bool_or(C2_NM = '남자') AND bool_or(C2_NM = '여자')
),
c AS (SELECT y.* FROM y JOIN sex_tables s ON y.TBL_ID = s.TBL_ID),
g AS (
  SELECT TBL_ID, ITM_ID, C1,
    arg_min(value, (C3 IS NULL, coalesce(C3, ''), value)) FILTER (WHERE C2_NM = '계' AND PRD_DE = '2023' AND value IS NOT NULL) AS t_2023,
    arg_min(value, (C3 IS NULL, coalesce(C3, ''), value)) FILTER (WHERE C2_NM = '계' AND PRD_DE = '2024' AND value IS NOT NULL) AS t_2024,
    arg_min(value, (C3 IS NULL, coalesce(C3, ''), value)) FILTER (WHERE C2_NM = '남자' AND PRD_DE = '2023' AND value IS NOT NULL) AS m_2023,
    arg_min(value, (C3 IS NULL, coalesce(C3, ''), value)) FILTER (WHERE C2_NM = '남자' AND PRD_DE = '2024' AND value IS NOT NULL) AS m_2024,
    arg_min(value, (C3 IS NULL, coalesce(C3, ''), value)) FILTER (WHERE C2_NM = '여자' AND PRD_DE = '2023' AND value IS NOT NULL) AS f_2023,
    arg_min(value, (C3 IS NULL, coalesce(C3, ''), value)) FILTER (WHERE C2_NM = '여자' AND PRD_DE = '2024' AND value IS NOT NULL) AS f_2024
  FROM c
  GROUP BY TBL_ID, ITM_ID, C1
)
SELECT * FROM g WHERE coalesce(t_2023, t_2024, m_2023, m_2024, f_2023, f_2024) IS NOT NULL
