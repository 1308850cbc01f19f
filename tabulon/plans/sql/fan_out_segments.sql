WITH /*CURRENT_CELLS*/,
survey AS (SELECT * FROM cells WHERE starts_with(C1, 'A')),
per AS (
  SELECT TBL_ID, ITM_ID, C1, C2, PRD_DE,
    arg_min_null(value, (C3 IS NULL, coalesce(C3, ''))) AS value
  FROM survey
  GROUP BY TBL_ID, ITM_ID, C1, C2, PRD_DE
),
segments AS (
  SELECT DISTINCT set_id,
    regexp_replace(replace(member, '''', ''), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS member
  FROM member_sets
  WHERE set_kind = 'segment'
)
SELECT s.set_id, p.TBL_ID, p.ITM_ID, p.C1, p.C2, p.PRD_DE, p.value
FROM per p JOIN segments s ON p.C1 = s.member
