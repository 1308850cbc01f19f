WITH /*CURRENT_CELLS*/,
spine AS (
  SELECT list(struct_pack(code := code, row_order := rn) ORDER BY code) AS members
  FROM (SELECT code, row_number() OVER (ORDER BY code) AS rn FROM (SELECT DISTINCT code FROM areas WHERE level IN (0, 1)))
),
grid AS (
  SELECT TBL_ID, ITM_ID, code, row_order, unnest([2020, 2021, 2022, 2023, 2024]) AS year
  FROM (
    SELECT TBL_ID, ITM_ID, m.code AS code, m.row_order AS row_order
    FROM (
      SELECT TBL_ID, ITM_ID, unnest((SELECT members FROM spine)) AS m
      FROM (SELECT DISTINCT TBL_ID, ITM_ID FROM cells WHERE PRD_SE = 'Y')
    )
  )
),
vals AS (
  SELECT TBL_ID, ITM_ID, C1, CAST(PRD_DE AS INT) AS year,
    arg_min_null(value, (C2 IS NULL, coalesce(C2, ''), C3 IS NULL, coalesce(C3, ''))) AS value
  FROM cells
  WHERE PRD_SE = 'Y' AND PRD_DE IN ('2020', '2021', '2022', '2023', '2024')
    AND (C2 IS NULL OR C2 IN ('0', '00', '000')) AND (C3 IS NULL OR C3 IN ('0', '00', '000'))
  GROUP BY TBL_ID, ITM_ID, C1, PRD_DE
)
SELECT g.TBL_ID, g.ITM_ID, CAST(g.row_order AS INT) AS row_order, g.code, g.year, v.value
FROM grid g LEFT JOIN vals v ON g.TBL_ID = v.TBL_ID AND g.ITM_ID = v.ITM_ID AND g.code = v.C1 AND g.year = v.year
