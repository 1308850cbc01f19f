WITH /*CURRENT_CELLS*/,
age_tables AS (SELECT DISTINCT TBL_ID FROM cells WHERE C2_NM = '20 - 24세'),
s AS (
  SELECT c.TBL_ID, C1, PRD_DE,
    sum(coalesce(value, 0.0)) FILTER (WHERE C2 IN ('025', '030', '035', '040')) AS num,
    sum(coalesce(value, 0.0)) FILTER (WHERE C2 IN ('070', '075', '080', '085', '090', '095', '100', '105')) AS den
  FROM cells c JOIN age_tables a ON c.TBL_ID = a.TBL_ID
  WHERE ITM_ID = 'T1' AND C2 IN ('025', '030', '035', '040', '070', '075', '080', '085', '090', '095', '100', '105')
    AND PRD_DE IN ('2020', '2021', '2022', '2023', '2024')
  GROUP BY ALL
),
r AS (SELECT TBL_ID, C1, PRD_DE, CASE WHEN den <> 0 THEN num / den END AS ratio FROM s),
areas_rows AS (
  SELECT TBL_ID, C1, false AS is_subtotal,
    max(ratio) FILTER (WHERE PRD_DE = '2020') AS u2020,
    max(ratio) FILTER (WHERE PRD_DE = '2021') AS u2021,
    max(ratio) FILTER (WHERE PRD_DE = '2022') AS u2022,
    max(ratio) FILTER (WHERE PRD_DE = '2023') AS u2023,
    max(ratio) FILTER (WHERE PRD_DE = '2024') AS u2024
  FROM r
  GROUP BY TBL_ID, C1
),
sets AS (
  SELECT DISTINCT set_id, label, set_order,
    regexp_replace(replace(member, '''', ''), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS member
  FROM member_sets
  WHERE set_id IN ('metro', 'cities', 'provinces')
),
means AS (
  SELECT r.TBL_ID, r.PRD_DE, s.set_id, s.label, ROUND_HALF_EVEN(avg(r.ratio), 2) AS m
  FROM r JOIN sets s ON r.C1 = s.member
  WHERE r.ratio IS NOT NULL
  GROUP BY r.TBL_ID, r.PRD_DE, s.set_id, s.label, s.set_order
),
sub_rows AS (
  SELECT TBL_ID, label AS C1, true AS is_subtotal,
    max(m) FILTER (WHERE PRD_DE = '2020') AS u2020,
    max(m) FILTER (WHERE PRD_DE = '2021') AS u2021,
    max(m) FILTER (WHERE PRD_DE = '2022') AS u2022,
    max(m) FILTER (WHERE PRD_DE = '2023') AS u2023,
    max(m) FILTER (WHERE PRD_DE = '2024') AS u2024
  FROM means
  GROUP BY TBL_ID, set_id, label
),
all_rows AS (SELECT * FROM areas_rows UNION ALL SELECT * FROM sub_rows)
SELECT TBL_ID, C1, is_subtotal,
  ROUND_HALF_EVEN(u2020, 2) AS r2020, ROUND_HALF_EVEN(u2021, 2) AS r2021, ROUND_HALF_EVEN(u2022, 2) AS r2022,
  ROUND_HALF_EVEN(u2023, 2) AS r2023, ROUND_HALF_EVEN(u2024, 2) AS r2024,
  CASE WHEN u2020 > 0 AND u2024 > 0 THEN ROUND_HALF_EVEN((pow(u2024 / u2020, 1.0 / 4) - 1) * 100, 1) END AS cagr,
  -- Risk stages: high, entering, caution, normal, low.
  CASE
    WHEN u2024 IS NULL THEN NULL
    WHEN u2024 < 0.2 THEN '고위험'
    WHEN u2024 < 0.5 THEN '위험진입'
    WHEN u2024 < 1.0 THEN '주의단계'
    WHEN u2024 < 1.5 THEN '보통'
    ELSE '저위험'
  END AS stage
FROM all_rows
