WITH /*CURRENT_CELLS*/,
age_tables AS (SELECT DISTINCT TBL_ID FROM cells WHERE C2_NM = '20 - 24세'),
s AS (
  SELECT c.TBL_ID, C1, PRD_DE,
    sum(coalesce(value, 0.0)) FILTER (WHERE ITM_ID = 'T1' AND C2 IN ('025', '030', '035', '040')) AS num,
    sum(coalesce(value, 0.0)) FILTER (WHERE ITM_ID = 'T1' AND C2 IN ('070', '075', '080', '085', '090', '095', '100', '105')) AS den
  FROM cells c JOIN age_tables a ON c.TBL_ID = a.TBL_ID
  WHERE ITM_ID = 'T1' AND C2 IN ('025', '030', '035', '040', '070', '075', '080', '085', '090', '095', '100', '105')
  GROUP BY ALL
)
SELECT TBL_ID, C1, PRD_DE, num, den, CASE WHEN den <> 0 THEN num / den END AS ratio FROM s
