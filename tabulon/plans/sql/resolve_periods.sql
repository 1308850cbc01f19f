WITH o AS (
  SELECT TBL_ID, regexp_replace(PRD_DE, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS p
  FROM observations
  WHERE PRD_SE = 'Q'
),
available AS (
  SELECT DISTINCT TBL_ID, CAST(substr(p, 1, 4) AS INT) AS year, CAST(regexp_extract(p, '([1-4])(/4)?$', 1) AS INT) AS quarter
  FROM o
  WHERE regexp_full_match(p, '[0-9]{4}(\.[1-4]/4|[Qq][1-4]|0[1-4]|[1-4])')
),
requested AS (
  SELECT TBL_ID, req_year, unnest([1, 2, 3, 4]) AS req_quarter
  FROM (SELECT TBL_ID, unnest([2023, 2024, 2025]) AS req_year FROM (SELECT DISTINCT TBL_ID FROM o))
),
m AS (
  SELECT r.TBL_ID, r.req_year, r.req_quarter,
    coalesce(bool_or(a.quarter = r.req_quarter), false) AS exact,
    max(a.quarter) FILTER (WHERE a.quarter < r.req_quarter) AS earlier,
    max(a.quarter) AS latest
  FROM requested r LEFT JOIN available a ON a.TBL_ID = r.TBL_ID AND a.year = r.req_year
  GROUP BY r.TBL_ID, r.req_year, r.req_quarter
),
res AS (
  SELECT *,
    CASE WHEN exact THEN req_quarter ELSE coalesce(earlier, latest, req_quarter) END AS res_quarter,
    CASE WHEN exact THEN 'exact' WHEN earlier IS NOT NULL THEN 'earlier'
         WHEN latest IS NOT NULL THEN 'latest_in_year' ELSE 'none' END AS how
  FROM m
)
SELECT TBL_ID, req_year, req_quarter, res_quarter, req_year || '.' || res_quarter || '/4' AS res_label, how FROM res
