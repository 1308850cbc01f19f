WITH /*CURRENT_CELLS*/,
pivot_rows AS (
  SELECT DISTINCT TBL_ID, ITM_ID, C1 FROM cells
  WHERE PRD_SE = 'Y' AND C1 IS NOT NULL AND value IS NOT NULL
    AND PRD_DE IN ('2020', '2021', '2022', '2023', '2024')
    AND (C2 IS NULL OR C2 IN ('0', '00', '000')) AND (C3 IS NULL OR C3 IN ('0', '00', '000'))
),
names AS (SELECT TBL_ID, ITM_ID, min(ITM_NM) AS nm FROM cells GROUP BY TBL_ID, ITM_ID),
numbered AS (
  SELECT r.TBL_ID, r.ITM_ID, r.C1, n.nm,
    CAST(row_number() OVER (PARTITION BY r.TBL_ID, r.ITM_ID ORDER BY r.C1) AS INT) AS row_order
  FROM pivot_rows r LEFT JOIN names n ON r.TBL_ID = n.TBL_ID AND r.ITM_ID = n.ITM_ID
)
SELECT TBL_ID, ITM_ID, C1, row_order, CASE WHEN row_order = 1 THEN coalesce(nm, '') ELSE '' END AS item_label
FROM numbered
