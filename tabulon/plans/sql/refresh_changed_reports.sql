WITH /*CURRENT_CELLS*/,
states AS (
  SELECT TBL_ID,
    arg_max_null(DT, (loaded_at, request_seq, rec_pos)) AS after,
    arg_max_null(DT, (loaded_at, request_seq, rec_pos))
      FILTER (WHERE loaded_at < TIMESTAMPTZ '2025-12-01 00:00:00+00') AS before,
    count(*) FILTER (WHERE loaded_at < TIMESTAMPTZ '2025-12-01 00:00:00+00') AS rows_before
  FROM keyed
  GROUP BY TBL_ID, ITM_ID, k1, k2, k3, kp
),
changed AS (SELECT DISTINCT TBL_ID FROM states WHERE before IS DISTINCT FROM after OR rows_before = 0),
area AS (
  SELECT TBL_ID, ITM_ID, C1, PRD_DE,
    arg_min(value, (C2 IS NULL, coalesce(C2, ''), C3 IS NULL, coalesce(C3, ''))) FILTER (WHERE value IS NOT NULL) AS value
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
    max(value) FILTER (WHERE PRD_DE = '2024') AS y2024
  FROM area GROUP BY ALL
  HAVING coalesce(y2020, y2021, y2022, y2023, y2024) IS NOT NULL
),
sets AS (
  SELECT DISTINCT set_id, label,
    regexp_replace(replace(member, '''', ''), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS member
  FROM member_sets WHERE set_id IN ('metro', 'cities', 'provinces')
),
subs AS (
  SELECT w.TBL_ID, w.ITM_ID, s.label AS C1, true AS is_subtotal,
    sum(y2020) AS y2020, sum(y2021) AS y2021, sum(y2022) AS y2022, sum(y2023) AS y2023, sum(y2024) AS y2024
  FROM wide w JOIN sets s ON w.C1 = s.member
  GROUP BY w.TBL_ID, w.ITM_ID, s.set_id, s.label
),
r AS (
  SELECT TBL_ID, ITM_ID, C1, false AS is_subtotal, y2020, y2021, y2022, y2023, y2024 FROM wide
  UNION ALL SELECT * FROM subs
),
b AS (
  SELECT *, max(CASE WHEN C1 = '00' AND NOT is_subtotal THEN y2024 END) OVER (PARTITION BY TBL_ID, ITM_ID) AS base FROM r
)
SELECT TBL_ID, ITM_ID, C1, is_subtotal, TBL_ID IN (SELECT TBL_ID FROM changed) AS refreshed,
  y2020, y2021, y2022, y2023, y2024,
  CASE WHEN base <> 0 THEN ROUND_HALF_EVEN(y2024 * 100.0 / base, 1) END AS share,
  CASE WHEN y2020 > 0 AND y2024 > 0 THEN ROUND_HALF_EVEN((pow(y2024 / y2020, 1.0 / 4) - 1) * 100, 1) END AS cagr
FROM b
