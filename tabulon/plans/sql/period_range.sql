WITH /*CURRENT_CELLS*/,
yearly AS (SELECT *, TRY_CAST(PRD_DE AS INT) AS y FROM cells WHERE PRD_SE = 'Y')
SELECT 'y2015_2020' AS range, TBL_ID, ITM_ID, C1, C2, C3, PRD_DE, value FROM yearly WHERE y BETWEEN 2015 AND 2020
UNION ALL
SELECT 'from2022' AS range, TBL_ID, ITM_ID, C1, C2, C3, PRD_DE, value FROM yearly WHERE y >= 2022
