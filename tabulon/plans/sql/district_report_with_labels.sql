WITH /*CURRENT_CELLS*/,
named AS (
  SELECT TBL_ID,
    regexp_replace(replace(C1, '''', ''), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS code,
    regexp_replace(regexp_replace(C1_NM, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g'), '[\s\pZ\x{85}\x0B]{2,}', '', 'g') AS name,
    loaded_at, request_seq, rec_pos
  FROM observations
),
per_code AS (
  SELECT TBL_ID, code, arg_max(name, (loaded_at, request_seq, rec_pos)) AS name
  FROM named
  GROUP BY TBL_ID, code
),
repeats AS (SELECT TBL_ID, name, count(*) AS n FROM per_code GROUP BY TBL_ID, name),
-- Province names lose the first matching administrative suffix, in this order.
parents AS (
  SELECT TBL_ID, code AS parent,
    CASE
      WHEN suffix(name, '특별자치시') THEN left(name, length(name) - 5)
      WHEN suffix(name, '특별자치도') THEN left(name, length(name) - 5)
      WHEN suffix(name, '특별시') THEN left(name, length(name) - 3)
      WHEN suffix(name, '광역시') THEN left(name, length(name) - 3)
      WHEN suffix(name, '자치시') THEN left(name, length(name) - 3)
      WHEN suffix(name, '자치도') THEN left(name, length(name) - 3)
      WHEN suffix(name, '도') THEN left(name, length(name) - 1)
      ELSE name
    END AS parent_short
  FROM per_code
  WHERE length(code) = 2 AND code <> '00'
),
labels AS (
  SELECT c.TBL_ID, c.code, c.name,
    CASE WHEN length(c.code) > 2 AND r.n >= 2 AND p.parent_short IS NOT NULL
         THEN p.parent_short || '_' || c.name ELSE c.name END AS label
  FROM per_code c
  LEFT JOIN repeats r ON r.TBL_ID = c.TBL_ID AND r.name = c.name
  LEFT JOIN parents p ON p.TBL_ID = c.TBL_ID AND p.parent = substr(c.code, 1, 2)
),
area AS (
  SELECT TBL_ID, ITM_ID, C1, PRD_DE,
    arg_min(value, (C2 IS NULL, coalesce(C2, ''), C3 IS NULL, coalesce(C3, ''))) FILTER (WHERE value IS NOT NULL) AS value
  FROM cells
  WHERE PRD_SE = 'Y' AND (C2 IS NULL OR C2 IN ('0', '00', '000')) AND (C3 IS NULL OR C3 IN ('0', '00', '000'))
  GROUP BY ALL
),
p AS (
  SELECT TBL_ID, ITM_ID, C1,
    max(value) FILTER (WHERE PRD_DE = '2020') AS y2020,
    max(value) FILTER (WHERE PRD_DE = '2021') AS y2021,
    max(value) FILTER (WHERE PRD_DE = '2022') AS y2022,
    max(value) FILTER (WHERE PRD_DE = '2023') AS y2023,
    max(value) FILTER (WHERE PRD_DE = '2024') AS y2024
  FROM area WHERE C1 IS NOT NULL
  GROUP BY ALL
  HAVING coalesce(y2020, y2021, y2022, y2023, y2024) IS NOT NULL
),
district_tables AS (SELECT DISTINCT TBL_ID FROM cells WHERE length(C1) = 5)
SELECT p.TBL_ID, p.ITM_ID, p.C1, l.label, p.y2020, p.y2021, p.y2022, p.y2023, p.y2024
FROM p
LEFT JOIN labels l ON l.TBL_ID = p.TBL_ID AND l.code = p.C1
WHERE p.TBL_ID IN (SELECT TBL_ID FROM district_tables)
