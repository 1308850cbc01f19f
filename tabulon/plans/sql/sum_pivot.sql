WITH /*CURRENT_CELLS*/,
t AS (SELECT DISTINCT TBL_ID FROM cells WHERE PRD_SE = 'Y' AND C2 IS NOT NULL),
c AS (
  SELECT c.* FROM cells c JOIN t ON c.TBL_ID = t.TBL_ID
  WHERE c.PRD_SE = 'Y' AND c.C2 NOT IN ('0', '00', '000') AND (c.C3 IS NULL OR c.C3 IN ('0', '00', '000'))
),
g AS (
  SELECT TBL_ID, ITM_ID, C1,
    sum(coalesce(value, 0.0)) FILTER (WHERE PRD_DE = '2020') AS y2020,
    sum(coalesce(value, 0.0)) FILTER (WHERE PRD_DE = '2021') AS y2021,
    sum(coalesce(value, 0.0)) FILTER (WHERE PRD_DE = '2022') AS y2022,
    sum(coalesce(value, 0.0)) FILTER (WHERE PRD_DE = '2023') AS y2023,
    sum(coalesce(value, 0.0)) FILTER (WHERE PRD_DE = '2024') AS y2024
  FROM c
  GROUP BY TBL_ID, ITM_ID, C1
)
SELECT * FROM g
WHERE y2020 IS NOT NULL OR y2021 IS NOT NULL OR y2022 IS NOT NULL OR y2023 IS NOT NULL OR y2024 IS NOT NULL
