WITH /*CURRENT_CELLS*/,
vals AS (
  SELECT TBL_ID, ITM_NM, C1, PRD_DE, arg_min(value, (ITM_ID, C2 IS NOT NULL, C2, C3 IS NOT NULL, C3)) AS v
  FROM cells
  WHERE PRD_SE = 'Y' AND value IS NOT NULL AND C1 IN (SELECT code FROM areas)
    AND (C2 IS NULL OR C2 IN ('0', '00', '000')) AND (C3 IS NULL OR C3 IN ('0', '00', '000'))
  GROUP BY ALL
),
pop AS (SELECT TBL_ID, C1, PRD_DE, v FROM vals WHERE ITM_NM = '총인구(명)'),
flow AS (SELECT ITM_NM, C1, PRD_DE, arg_min(v, TBL_ID) AS v FROM vals GROUP BY ALL),
wide AS (
  SELECT p.TBL_ID, p.C1, p.PRD_DE, p.v AS population, b.v AS births, d.v AS deaths, i.v AS moved_in, o.v AS moved_out,
    p.v - q.v AS ch, b.v - d.v AS na, i.v - o.v AS mi
  FROM pop p
  LEFT JOIN pop q ON q.TBL_ID = p.TBL_ID AND q.C1 = p.C1 AND TRY_CAST(q.PRD_DE AS INT) = TRY_CAST(p.PRD_DE AS INT) - 1
  LEFT JOIN flow b ON b.C1 = p.C1 AND b.PRD_DE = p.PRD_DE AND b.ITM_NM = '출생아수(명)'
  LEFT JOIN flow d ON d.C1 = p.C1 AND d.PRD_DE = p.PRD_DE AND d.ITM_NM = '사망자수(명)'
  LEFT JOIN flow i ON i.C1 = p.C1 AND i.PRD_DE = p.PRD_DE AND i.ITM_NM = '전입(명)'
  LEFT JOIN flow o ON o.C1 = p.C1 AND o.PRD_DE = p.PRD_DE AND o.ITM_NM = '전출(명)'
)
SELECT TBL_ID, C1, (SELECT max(name) FROM areas WHERE code = C1) AS C1_NM, PRD_DE, population, births, deaths, moved_in, moved_out,
  ROUND_HALF_EVEN(ch, 2) AS change, ROUND_HALF_EVEN(na, 2) AS natural, ROUND_HALF_EVEN(mi, 2) AS migration,
  ROUND_HALF_EVEN(ch - na - mi, 2) AS unexplained
FROM wide
