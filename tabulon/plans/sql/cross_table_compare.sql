WITH /*CURRENT_CELLS*/,
dated AS (
  SELECT *, CASE
    WHEN PRD_SE = 'Y' AND regexp_full_match(PRD_DE, '[0-9]{4}') THEN make_date(CAST(PRD_DE AS INT), 1, 1)
    WHEN PRD_SE = 'M' AND regexp_full_match(PRD_DE, '[0-9]{4}(0[1-9]|1[0-2])') THEN make_date(CAST(left(PRD_DE, 4) AS INT), CAST(right(PRD_DE, 2) AS INT), 1)
    WHEN PRD_SE = 'Q' AND regexp_full_match(PRD_DE, '[0-9]{4}(\.[1-4]/4|[Qq][1-4]|0[1-4]|[1-4])') THEN make_date(CAST(left(PRD_DE, 4) AS INT), CAST(regexp_extract(substr(PRD_DE, 5), '[1-4]') AS INT) * 3 - 2, 1) END AS period_start
  FROM cells
),
latest AS (
  SELECT * FROM dated WHERE period_start IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TBL_ID, ITM_ID, C1, C2, C3, period_start
    ORDER BY loaded_at DESC, request_seq DESC, rec_pos DESC) = 1
),
placed AS (
  SELECT l.*, (SELECT min(code) FROM areas a WHERE a.code = l.C1) AS area FROM latest l
),
members AS (
  SELECT TBL_ID, ITM_ID, C1, C2, C3, period_start, 1 AS level, C1 AS code, C1_NM AS nm FROM placed WHERE area IS NULL
  UNION ALL SELECT TBL_ID, ITM_ID, C1, C2, C3, period_start, 2, C2, C2_NM FROM placed
  UNION ALL SELECT TBL_ID, ITM_ID, C1, C2, C3, period_start, 3, C3, C3_NM FROM placed
),
named AS (SELECT *, regexp_replace(nm, '[\s\pZ\x{85}\x0B]+', '', 'g') AS t FROM members),
read AS (
  SELECT *,
    CASE t WHEN '남자' THEN 'M' WHEN '여자' THEN 'F' END AS sex,
    CASE WHEN regexp_full_match(t, '[0-9]+-[0-9]+세') THEN CAST(split_part(t, '-', 1) AS INT)
         WHEN regexp_full_match(t, '[0-9]+세이하') THEN 0
         WHEN regexp_full_match(t, '[0-9]+(세이상|\+)') THEN CAST(regexp_extract(t, '[0-9]+') AS INT) END AS age_from,
    CASE WHEN regexp_full_match(t, '[0-9]+-[0-9]+세') THEN CAST(regexp_extract(t, '-([0-9]+)', 1) AS INT)
         WHEN regexp_full_match(t, '[0-9]+세이하') THEN CAST(regexp_extract(t, '[0-9]+') AS INT) END AS age_to
  FROM named
),
dims AS (
  SELECT TBL_ID, ITM_ID, C1, C2, C3, period_start, min(sex) AS sex, min(age_from) AS age_from, min(age_to) AS age_to,
    coalesce(string_agg(CASE WHEN t IS NULL THEN code
      WHEN sex IS NULL AND age_from IS NULL AND t NOT IN ('계', '총계', '합계', '전체', '총가구') THEN t END, '|' ORDER BY level), '') AS other
  FROM read GROUP BY ALL
),
conformed AS (
  SELECT p.TBL_ID, p.ITM_ID, p.C1, p.C2, p.C3, p.period_start, p.PRD_SE AS freq, p.ITM_NM, p.area,
    d.sex, d.age_from, d.age_to, d.other, p.value
  FROM placed p JOIN dims d ON p.TBL_ID = d.TBL_ID AND p.ITM_ID = d.ITM_ID AND p.C1 = d.C1
    AND p.C2 IS NOT DISTINCT FROM d.C2 AND p.C3 IS NOT DISTINCT FROM d.C3 AND p.period_start = d.period_start
),
found AS (
  SELECT ITM_NM, freq, period_start, area, sex, age_from, age_to, other, count(DISTINCT TBL_ID) AS tables,
    min(value) AS low, max(value) AS high, min((value, TBL_ID)) AS l, min((-value, TBL_ID)) AS h
  FROM conformed WHERE value IS NOT NULL AND ITM_NM IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT TBL_ID) > 1
)
SELECT * EXCLUDE (l, h), l[2] AS low_tbl, h[2] AS high_tbl,
  CASE WHEN low <> 0 THEN ROUND_HALF_EVEN(100.0 * (high - low) / abs(low), 1) END AS spread_pct
FROM found
