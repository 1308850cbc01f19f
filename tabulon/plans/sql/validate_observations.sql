WITH known AS (SELECT DISTINCT tbl_id FROM stat_tables),
o AS (
  SELECT d.*, k.tbl_id AS known_tbl,
    regexp_replace(d.DT, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS dt_trim,
    regexp_replace(d.PRD_DE, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS p,
    regexp_replace(d.C1, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS c1_trim
  FROM (SELECT DISTINCT * FROM observations) d LEFT JOIN known k ON d.TBL_ID = k.tbl_id
),
failing AS (
  SELECT request_seq, rec_pos, TBL_ID, 'unknown_table' AS rule, TBL_ID AS raw FROM o WHERE known_tbl IS NULL
  UNION ALL
  SELECT request_seq, rec_pos, TBL_ID, 'bad_value', DT FROM o
  WHERE DT IS NOT NULL AND NOT regexp_full_match(dt_trim, '-?[0-9]+(\.[0-9]+)?')
  UNION ALL
  SELECT request_seq, rec_pos, TBL_ID, 'null_value', DT FROM o WHERE DT IS NULL
  UNION ALL
  SELECT request_seq, rec_pos, TBL_ID, 'bad_period', PRD_DE FROM o
  WHERE NOT coalesce(CASE PRD_SE
    WHEN 'Y' THEN regexp_full_match(p, '[0-9]{4}')
    WHEN 'M' THEN regexp_full_match(p, '[0-9]{4}(0[1-9]|1[0-2])')
    WHEN 'Q' THEN regexp_full_match(p, '[0-9]{4}(\.[1-4]/4|[Qq][1-4]|0[1-4]|[1-4])')
    ELSE false END, false)
  UNION ALL
  SELECT request_seq, rec_pos, TBL_ID, 'bad_code', C1 FROM o WHERE C1 <> c1_trim OR contains(C1, '''')
)
SELECT DISTINCT * FROM failing
