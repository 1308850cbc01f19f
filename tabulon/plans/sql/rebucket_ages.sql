WITH /*CURRENT_CELLS*/,
age_tables AS (SELECT DISTINCT TBL_ID FROM cells WHERE C2_NM LIKE '%세'),
c AS (
  SELECT c.*, TRY_CAST(regexp_extract(c.C2_NM, '([0-9]+)', 1) AS INT) AS n
  FROM cells c JOIN age_tables a ON c.TBL_ID = a.TBL_ID
),
banded AS (
  SELECT TBL_ID, ITM_ID, C1, PRD_DE, value,
    -- Bands: all ages, 9 and under, 100 and over, else the decade.
    CASE
      WHEN C2_NM IN ('계', '총계', '합계') THEN '계'
      WHEN n IS NULL THEN NULL
      WHEN n <= 9 THEN '9세 이하'
      WHEN n >= 100 THEN '100세 이상'
      ELSE CAST((n // 10) * 10 AS VARCHAR) || '-' || CAST((n // 10) * 10 + 9 AS VARCHAR) || '세'
    END AS band,
    CASE
      WHEN C2_NM IN ('계', '총계', '합계') THEN 0
      WHEN n IS NULL THEN NULL
      WHEN n <= 9 THEN 1
      WHEN n >= 100 THEN 11
      ELSE n // 10 + 1
    END AS band_order
  FROM c
)
SELECT TBL_ID, ITM_ID, C1, PRD_DE, band, CAST(min(band_order) AS INT) AS band_order, sum(value) AS value
FROM banded
WHERE band IS NOT NULL
GROUP BY TBL_ID, ITM_ID, C1, PRD_DE, band
