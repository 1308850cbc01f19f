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
r AS (SELECT TBL_ID, C1, PRD_DE, CASE WHEN den <> 0 THEN num / den END AS ratio FROM s)
SELECT TBL_ID, C1, PRD_DE, ratio,
  -- Risk stages: high, entering, caution, normal, low.
  CASE
    WHEN ratio IS NULL THEN NULL
    WHEN ratio < 0.2 THEN '고위험'
    WHEN ratio < 0.5 THEN '위험진입'
    WHEN ratio < 1.0 THEN '주의단계'
    WHEN ratio < 1.5 THEN '보통'
    ELSE '저위험'
  END AS stage
FROM r
