WITH /*CURRENT_CELLS*/,
q AS (
  SELECT TBL_ID, ITM_ID, C1, C2, PRD_DE, value,
    CAST(substr(PRD_DE, 1, 4) AS INT) AS year,
    CAST(regexp_extract(PRD_DE, '([1-4])(/4)?$', 1) AS INT) AS quarter
  FROM cells
  WHERE PRD_SE = 'Q' AND regexp_full_match(PRD_DE, '[0-9]{4}(\.[1-4]/4|[Qq][1-4]|0[1-4]|[1-4])')
),
top AS (SELECT TBL_ID, year, max(quarter) AS quarter FROM q GROUP BY TBL_ID, year)
SELECT q.TBL_ID, q.ITM_ID, q.C1, q.C2, q.PRD_DE, q.year || '.' || q.quarter || '/4' AS period, q.year, q.quarter, q.value
FROM q JOIN top ON q.TBL_ID = top.TBL_ID AND q.year = top.year AND q.quarter = top.quarter
