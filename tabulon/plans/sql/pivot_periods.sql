WITH /*CURRENT_CELLS*/,
area AS (
  SELECT TBL_ID, ITM_ID, C1, PRD_DE,
    arg_min(value, (C2 IS NULL, coalesce(C2, ''), C3 IS NULL, coalesce(C3, ''))) FILTER (WHERE value IS NOT NULL) AS value
  FROM cells
  WHERE PRD_SE = 'Y' AND (C2 IS NULL OR C2 IN ('0', '00', '000')) AND (C3 IS NULL OR C3 IN ('0', '00', '000'))
  GROUP BY ALL
)
SELECT TBL_ID, ITM_ID, C1,
  max(value) FILTER (WHERE PRD_DE = '2020') AS y2020,
  max(value) FILTER (WHERE PRD_DE = '2021') AS y2021,
  max(value) FILTER (WHERE PRD_DE = '2022') AS y2022,
  max(value) FILTER (WHERE PRD_DE = '2023') AS y2023,
  max(value) FILTER (WHERE PRD_DE = '2024') AS y2024
FROM area WHERE C1 IS NOT NULL
GROUP BY ALL
HAVING coalesce(y2020, y2021, y2022, y2023, y2024) IS NOT NULL
