WITH /*CURRENT_CELLS*/,
c2_tables AS (SELECT DISTINCT TBL_ID FROM cells WHERE C2 IS NOT NULL),
spine AS (
  SELECT TBL_ID, C2, row_number() OVER (PARTITION BY TBL_ID ORDER BY C2) AS row_order
  FROM (SELECT DISTINCT TBL_ID, C2 FROM cells WHERE C2 IS NOT NULL)
),
nat AS (SELECT * FROM cells WHERE TBL_ID IN (SELECT TBL_ID FROM c2_tables) AND C1 = '00' AND C3 IS NULL),
items AS (SELECT DISTINCT TBL_ID, ITM_ID FROM nat),
grid AS (SELECT s.TBL_ID, s.C2, i.ITM_ID, s.row_order FROM spine s JOIN items i ON s.TBL_ID = i.TBL_ID),
w AS (
  SELECT g.TBL_ID, g.C2, g.ITM_ID, g.row_order,
    min(n.value) FILTER (WHERE n.PRD_DE = '2020') AS y2020,
    min(n.value) FILTER (WHERE n.PRD_DE = '2021') AS y2021,
    min(n.value) FILTER (WHERE n.PRD_DE = '2022') AS y2022,
    min(n.value) FILTER (WHERE n.PRD_DE = '2023') AS y2023,
    min(n.value) FILTER (WHERE n.PRD_DE = '2024') AS y2024
  FROM grid g LEFT JOIN nat n ON n.TBL_ID = g.TBL_ID AND n.ITM_ID = g.ITM_ID AND n.C2 = g.C2
  GROUP BY g.TBL_ID, g.C2, g.ITM_ID, g.row_order
)
SELECT TBL_ID, C2, ITM_ID, CAST(row_order AS INT) AS row_order, y2020, y2021, y2022, y2023, y2024,
  CASE WHEN y2020 > 0 AND y2024 > 0 THEN ROUND_HALF_EVEN((pow(y2024 / y2020, 1.0 / 4) - 1) * 100, 1) END AS cagr
FROM w
