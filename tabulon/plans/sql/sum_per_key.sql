WITH /*CURRENT_CELLS*/
SELECT TBL_ID, ITM_ID, PRD_DE, C2_NM, sum(coalesce(value, 0.0)) AS total, count(*) AS cells
FROM cells WHERE C1 <> '00'
GROUP BY ALL
