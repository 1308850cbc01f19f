WITH /*CURRENT_CELLS*/,
age_tables AS (SELECT DISTINCT TBL_ID FROM cells WHERE C2_NM = '20 - 24세'),
c AS (SELECT c.* FROM cells c JOIN age_tables a ON c.TBL_ID = a.TBL_ID WHERE c.ITM_ID = 'T1'),
buckets AS (
  SELECT DISTINCT set_id,
    regexp_replace(replace(member, '''', ''), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS member
  FROM member_sets
  WHERE set_kind = 'bucket'
),
v AS (
  SELECT c.TBL_ID, c.C1, c.PRD_DE, b.set_id AS bucket, coalesce(c.value, 0.0) AS v
  FROM c JOIN buckets b ON c.C2 = b.member
  UNION ALL
  SELECT TBL_ID, C1, PRD_DE, 'total', coalesce(value, 0.0) FROM c WHERE C2 = '000'
  UNION ALL
  SELECT DISTINCT c.TBL_ID, c.C1, c.PRD_DE, n.bucket, CAST(NULL AS DOUBLE)
  FROM c, (SELECT set_id AS bucket FROM buckets UNION SELECT 'total') n
)
SELECT TBL_ID, C1, PRD_DE, bucket, sum(v) AS value FROM v GROUP BY TBL_ID, C1, PRD_DE, bucket
