WITH /*CURRENT_CELLS*/,
lft AS (
  SELECT TBL_ID, C2 AS left_code, row_number() OVER (PARTITION BY TBL_ID ORDER BY C2) AS pos
  FROM (SELECT DISTINCT TBL_ID, C2 FROM cells WHERE C2 IS NOT NULL)
),
rgt AS (
  SELECT TBL_ID, ITM_ID AS right_item, row_number() OVER (PARTITION BY TBL_ID ORDER BY ITM_ID) AS pos
  FROM (SELECT DISTINCT TBL_ID, ITM_ID FROM cells WHERE TBL_ID IN (SELECT TBL_ID FROM cells WHERE C2 IS NOT NULL))
)
SELECT coalesce(l.TBL_ID, r.TBL_ID) AS TBL_ID, CAST(coalesce(l.pos, r.pos) AS INT) AS pos, l.left_code, r.right_item
FROM lft l FULL OUTER JOIN rgt r ON l.TBL_ID = r.TBL_ID AND l.pos = r.pos
