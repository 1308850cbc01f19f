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
),
d AS (SELECT *, ROUND_HALF_EVEN(CASE WHEN hh <> 0 THEN pop / hh END, 2) AS per_hh FROM g),
long AS (
  SELECT TBL_ID, C1, C1_NM, PRD_DE, 'pop' AS metric, 1 AS metric_order, pop AS value FROM d
  UNION ALL SELECT TBL_ID, C1, C1_NM, PRD_DE, 'hh', 2, hh FROM d
  UNION ALL SELECT TBL_ID, C1, C1_NM, PRD_DE, 'per_hh', 3, per_hh FROM d
),
wide AS (
  SELECT TBL_ID, C1, metric, metric_order,
    arg_min_null(value, (C1_NM IS NULL, coalesce(C1_NM, ''))) FILTER (WHERE PRD_DE = '2020') AS y2020,
    arg_min_null(value, (C1_NM IS NULL, coalesce(C1_NM, ''))) FILTER (WHERE PRD_DE = '2021') AS y2021,
    arg_min_null(value, (C1_NM IS NULL, coalesce(C1_NM, ''))) FILTER (WHERE PRD_DE = '2022') AS y2022,
    arg_min_null(value, (C1_NM IS NULL, coalesce(C1_NM, ''))) FILTER (WHERE PRD_DE = '2023') AS y2023,
    arg_min_null(value, (C1_NM IS NULL, coalesce(C1_NM, ''))) FILTER (WHERE PRD_DE = '2024') AS y2024
  FROM long
  WHERE PRD_DE IN ('2020', '2021', '2022', '2023', '2024')
  GROUP BY TBL_ID, C1, metric, metric_order
)
SELECT TBL_ID, C1, metric, CAST(metric_order AS INT) AS metric_order, y2020, y2021, y2022, y2023, y2024
FROM wide
WHERE coalesce(y2020, y2021, y2022, y2023, y2024) IS NOT NULL
