WITH /*CURRENT_CELLS*/,
survey AS (SELECT * FROM cells WHERE starts_with(C1, 'A') AND PRD_DE = '2024'),
per AS (
  SELECT TBL_ID, ITM_ID, C1, C2, arg_min_null(value, (C3 IS NULL, coalesce(C3, ''))) AS value
  FROM survey
  GROUP BY TBL_ID, ITM_ID, C1, C2
),
totals AS (
  SELECT TBL_ID, ITM_ID, C1, arg_min_null(value, C2) AS total
  FROM per
  WHERE C2 IN ('0', '00', '000', 'B00')
  GROUP BY TBL_ID, ITM_ID, C1
),
segments AS (
  SELECT DISTINCT set_id,
    regexp_replace(replace(member, '''', ''), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS member
  FROM member_sets
  WHERE set_kind = 'segment'
)
SELECT s.set_id, p.TBL_ID, p.ITM_ID, p.C1, p.C2, p.value,
  ROUND_HALF_EVEN(CASE WHEN t.total <> 0 THEN p.value * 100.0 / t.total END, 1) AS share
FROM per p
JOIN segments s ON p.C1 = s.member
LEFT JOIN totals t ON p.TBL_ID = t.TBL_ID AND p.ITM_ID = t.ITM_ID AND p.C1 = t.C1
