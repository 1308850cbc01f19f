WITH /*CURRENT_CELLS*/,
area AS (
  SELECT TBL_ID, ITM_ID, C1, PRD_DE,
    arg_min(value, (C2 IS NULL, coalesce(C2, ''), C3 IS NULL, coalesce(C3, ''))) FILTER (WHERE value IS NOT NULL) AS value,
    max(ITM_NM) AS nm
  FROM cells
  WHERE PRD_SE = 'Y' AND (C2 IS NULL OR C2 IN ('0', '00', '000')) AND (C3 IS NULL OR C3 IN ('0', '00', '000'))
  GROUP BY ALL
),
wide AS (
  SELECT TBL_ID, ITM_ID, C1,
    max(value) FILTER (WHERE PRD_DE = '2020') AS y2020,
    max(value) FILTER (WHERE PRD_DE = '2021') AS y2021,
    max(value) FILTER (WHERE PRD_DE = '2022') AS y2022,
    max(value) FILTER (WHERE PRD_DE = '2023') AS y2023,
    max(value) FILTER (WHERE PRD_DE = '2024') AS y2024,
    bool_or(contains(nm, '(명)')) AS person
  FROM area
  GROUP BY ALL
  HAVING coalesce(y2020, y2021, y2022, y2023, y2024) IS NOT NULL
),
w AS (
  SELECT *,
    max(CASE WHEN C1 = '00' THEN y2024 END) OVER (PARTITION BY TBL_ID, ITM_ID) AS total,
    coalesce(bool_or(person) OVER (PARTITION BY TBL_ID, ITM_ID), false) AS person_item,
    row_number() OVER (PARTITION BY TBL_ID, ITM_ID ORDER BY C1 <> '00', C1) AS row_order
  FROM wide
)
SELECT TBL_ID, ITM_ID, C1, CAST(row_order AS INT) AS row_order, y2020, y2021, y2022, y2023, y2024,
  CASE WHEN person_item THEN ROUND_HALF_EVEN(CASE WHEN total <> 0 THEN y2024 * 100.0 / total END, 1) END AS share,
  ROUND_HALF_EVEN((y2024 - y2020) / 4.0, 2) AS annual_change,
  CASE WHEN y2020 > 0 AND y2024 > 0 THEN ROUND_HALF_EVEN((pow(y2024 / y2020, 1.0 / 4) - 1) * 100, 1) END AS cagr
FROM w
