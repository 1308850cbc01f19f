WITH /*CURRENT_CELLS*/,
age_tables AS (SELECT DISTINCT TBL_ID FROM cells WHERE C2_NM = '20 - 24세'),
s AS (
  SELECT c.TBL_ID, C1, PRD_DE,
    sum(coalesce(value, 0.0)) FILTER (WHERE C2 IN ('025', '030', '035', '040')) AS num,
    sum(coalesce(value, 0.0)) FILTER (WHERE C2 IN ('070', '075', '080', '085', '090', '095', '100', '105')) AS den
  FROM cells c JOIN age_tables a ON c.TBL_ID = a.TBL_ID
  WHERE ITM_ID = 'T1' AND C2 IN ('025', '030', '035', '040', '070', '075', '080', '085', '090', '095', '100', '105')
  GROUP BY ALL
),
r AS (SELECT TBL_ID, C1, PRD_DE, CASE WHEN den <> 0 THEN num / den END AS ratio FROM s),
sets AS (
  SELECT DISTINCT set_id, label, set_order,
    regexp_replace(replace(member, '''', ''), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS member
  FROM member_sets
  WHERE set_id IN ('metro', 'cities', 'provinces')
)
SELECT r.TBL_ID, r.PRD_DE, s.set_id, s.label, count(*) AS members, ROUND_HALF_EVEN(avg(r.ratio), 2) AS mean_ratio
FROM r JOIN sets s ON r.C1 = s.member
WHERE r.ratio IS NOT NULL
GROUP BY r.TBL_ID, r.PRD_DE, s.set_id, s.label, s.set_order
