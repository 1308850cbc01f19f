WITH /*CURRENT_CELLS*/,
plain AS (
  SELECT * FROM cells
  WHERE PRD_SE = 'Y' AND C1 IN (SELECT code FROM areas)
    AND (C2 IS NULL OR C2 IN ('0', '00', '000')) AND (C3 IS NULL OR C3 IN ('0', '00', '000'))
),
vals AS (
  SELECT TBL_ID, ITM_NM, C1, PRD_DE, arg_min(value, (ITM_ID, C2 IS NOT NULL, C2, C3 IS NOT NULL, C3)) AS v
  FROM plain WHERE value IS NOT NULL GROUP BY ALL
),
pop AS (
  SELECT TBL_ID, C1, PRD_DE, max(v) FILTER (ITM_NM = '총인구(명)') AS population,
    max(v) FILTER (ITM_NM = '남자인구(명)') AS male, max(v) FILTER (ITM_NM = '여자인구(명)') AS female
  FROM vals
  WHERE ITM_NM IN ('총인구(명)', '남자인구(명)', '여자인구(명)')
    AND TBL_ID IN (SELECT TBL_ID FROM plain WHERE ITM_NM = '총인구(명)')
  GROUP BY ALL
),
hh AS (SELECT C1, PRD_DE, arg_min(v, TBL_ID) AS households FROM vals WHERE ITM_NM = '세대수(세대)' GROUP BY ALL)
SELECT p.TBL_ID AS population_tbl, C1, (SELECT max(name) FROM areas WHERE code = C1) AS C1_NM, PRD_DE,
  population, male, female, households,
  CASE WHEN households <> 0 THEN ROUND_HALF_EVEN(population / households, 2) END AS people_per_household,
  CASE WHEN female <> 0 THEN ROUND_HALF_EVEN(male / female, 2) END AS sex_ratio
FROM pop p FULL JOIN hh USING (C1, PRD_DE)
