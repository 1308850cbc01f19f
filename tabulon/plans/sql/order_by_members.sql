WITH /*CURRENT_CELLS*/,
codes AS (SELECT DISTINCT TBL_ID, C1 FROM cells WHERE C1 IS NOT NULL),
listed AS (
  SELECT member, min(CASE set_id WHEN 'cities' THEN 1 ELSE 2 END) AS p
  FROM (
    SELECT set_id, regexp_replace(replace(member, '''', ''), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS member
    FROM member_sets
    WHERE set_id IN ('cities', 'metro')
  )
  GROUP BY member
)
SELECT c.TBL_ID, c.C1, l.member IS NOT NULL AS listed,
  CAST(row_number() OVER (PARTITION BY c.TBL_ID ORDER BY l.p IS NULL, l.p, c.C1) AS INT) AS row_order
FROM codes c LEFT JOIN listed l ON c.C1 = l.member
