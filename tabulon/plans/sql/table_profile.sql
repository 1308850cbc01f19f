WITH rows AS (
  SELECT *,
    regexp_replace(PRD_DE, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS period,
    regexp_replace(regexp_replace(ITM_NM, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g'), '[\s\pZ\x{85}\x0B]+', ' ', 'g') AS item_name
  FROM observations
),
levels AS (
  SELECT TBL_ID, 'C1' AS level, C1 AS raw, C1_NM AS nm FROM observations
  UNION ALL SELECT TBL_ID, 'C2', C2, C2_NM FROM observations
  UNION ALL SELECT TBL_ID, 'C3', C3, C3_NM FROM observations
),
members AS (
  SELECT DISTINCT TBL_ID, level,
    regexp_replace(replace(raw, '''', ''), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS code,
    regexp_replace(nm, '[\s\pZ\x{85}\x0B]+', '', 'g') AS name
  FROM levels
),
found AS (
  SELECT m.TBL_ID, m.level, bool_or(a.code IS NOT NULL) AS area, coalesce(bool_or(m.code = '00'), false) AS nation,
    bool_or(m.name = '남자') AND bool_or(m.name = '여자') AS sex,
    bool_or(regexp_matches(m.name, '[0-9]세')) AS age
  FROM members m
  LEFT JOIN areas a ON a.code = m.code AND regexp_replace(a.name, '[\s\pZ\x{85}\x0B]+', '', 'g') = m.name
  GROUP BY ALL
),
chosen AS (
  SELECT TBL_ID, min(level) FILTER (WHERE area) AS area_level, min(level) FILTER (WHERE sex) AS sex_level,
    min(level) FILTER (WHERE age) AS age_level
  FROM found GROUP BY TBL_ID
)
SELECT r.TBL_ID, c.area_level, c.sex_level, c.age_level, coalesce(any_value(f.nation), false) AS has_nation,
  list_sort(list(DISTINCT r.PRD_SE)) AS freqs,
  count(DISTINCT r.ITM_ID) AS items,
  coalesce(list_sort(list(DISTINCT r.item_name) FILTER (WHERE r.item_name IS NOT NULL)), []) AS item_names,
  min(CASE WHEN regexp_matches(r.period, '^[0-9]{4}') THEN CAST(left(r.period, 4) AS INT) END) AS first_year,
  max(CASE WHEN regexp_matches(r.period, '^[0-9]{4}') THEN CAST(left(r.period, 4) AS INT) END) AS last_year
FROM rows r
JOIN chosen c ON c.TBL_ID = r.TBL_ID
LEFT JOIN found f ON f.TBL_ID = r.TBL_ID AND f.level = c.area_level
GROUP BY r.TBL_ID, c.area_level, c.sex_level, c.age_level
