WITH /*CURRENT_CELLS*/,
a AS (SELECT * FROM cells WHERE PRD_SE = 'Y' AND C2 IS NULL AND C3 IS NULL),
sets AS (
  SELECT DISTINCT set_id, label,
    regexp_replace(replace(member, '''', ''), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS member
  FROM member_sets WHERE set_id IN ('metro', 'cities', 'provinces')
)
SELECT TBL_ID, ITM_ID, PRD_DE, C1 AS label, false AS is_subtotal, value FROM a
UNION ALL
SELECT a.TBL_ID, a.ITM_ID, a.PRD_DE, s.label, true, sum(a.value)
FROM a JOIN sets s ON a.C1 = s.member
GROUP BY a.TBL_ID, a.ITM_ID, a.PRD_DE, s.set_id, s.label
