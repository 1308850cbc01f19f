WITH /*CURRENT_CELLS*/,
c AS (SELECT * FROM cells WHERE TBL_ID = 'DT_7PX0101M' AND ITM_ID = 'T1' AND C1_NM IS NOT NULL),
g AS (
  SELECT C1_NM AS area_name,
    arg_min(value, (C1, C2 IS NULL, coalesce(C2, ''), C3 IS NULL, coalesce(C3, ''))) FILTER (WHERE PRD_DE = '202401' AND value IS NOT NULL) AS m2024_01,
    arg_min(value, (C1, C2 IS NULL, coalesce(C2, ''), C3 IS NULL, coalesce(C3, ''))) FILTER (WHERE PRD_DE = '202402' AND value IS NOT NULL) AS m2024_02,
    arg_min(value, (C1, C2 IS NULL, coalesce(C2, ''), C3 IS NULL, coalesce(C3, ''))) FILTER (WHERE PRD_DE = '202403' AND value IS NOT NULL) AS m2024_03,
    arg_min(value, (C1, C2 IS NULL, coalesce(C2, ''), C3 IS NULL, coalesce(C3, ''))) FILTER (WHERE PRD_DE = '202404' AND value IS NOT NULL) AS m2024_04,
    arg_min(value, (C1, C2 IS NULL, coalesce(C2, ''), C3 IS NULL, coalesce(C3, ''))) FILTER (WHERE PRD_DE = '202405' AND value IS NOT NULL) AS m2024_05,
    arg_min(value, (C1, C2 IS NULL, coalesce(C2, ''), C3 IS NULL, coalesce(C3, ''))) FILTER (WHERE PRD_DE = '202406' AND value IS NOT NULL) AS m2024_06,
    arg_min(value, (C1, C2 IS NULL, coalesce(C2, ''), C3 IS NULL, coalesce(C3, ''))) FILTER (WHERE PRD_DE = '202407' AND value IS NOT NULL) AS m2024_07,
    arg_min(value, (C1, C2 IS NULL, coalesce(C2, ''), C3 IS NULL, coalesce(C3, ''))) FILTER (WHERE PRD_DE = '202408' AND value IS NOT NULL) AS m2024_08,
    arg_min(value, (C1, C2 IS NULL, coalesce(C2, ''), C3 IS NULL, coalesce(C3, ''))) FILTER (WHERE PRD_DE = '202409' AND value IS NOT NULL) AS m2024_09,
    arg_min(value, (C1, C2 IS NULL, coalesce(C2, ''), C3 IS NULL, coalesce(C3, ''))) FILTER (WHERE PRD_DE = '202410' AND value IS NOT NULL) AS m2024_10,
    arg_min(value, (C1, C2 IS NULL, coalesce(C2, ''), C3 IS NULL, coalesce(C3, ''))) FILTER (WHERE PRD_DE = '202411' AND value IS NOT NULL) AS m2024_11,
    arg_min(value, (C1, C2 IS NULL, coalesce(C2, ''), C3 IS NULL, coalesce(C3, ''))) FILTER (WHERE PRD_DE = '202412' AND value IS NOT NULL) AS m2024_12
  FROM c
  GROUP BY C1_NM
)
SELECT * FROM g
WHERE coalesce(m2024_01, m2024_02, m2024_03, m2024_04, m2024_05, m2024_06,
               m2024_07, m2024_08, m2024_09, m2024_10, m2024_11, m2024_12) IS NOT NULL
