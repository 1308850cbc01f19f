WITH /*CURRENT_CELLS*/,
states AS (
  SELECT TBL_ID, ITM_ID, k1 AS C1, k2 AS C2, k3 AS C3, kp AS PRD_DE,
    arg_max_null(DT, (loaded_at, request_seq, rec_pos)) AS after,
    arg_max_null(DT, (loaded_at, request_seq, rec_pos))
      FILTER (WHERE loaded_at < TIMESTAMPTZ '2025-07-01 00:00:00+00') AS before,
    count(*) FILTER (WHERE loaded_at < TIMESTAMPTZ '2025-07-01 00:00:00+00') AS rows_before
  FROM keyed
  GROUP BY TBL_ID, ITM_ID, k1, k2, k3, kp
)
SELECT TBL_ID, ITM_ID, C1, C2, C3, PRD_DE, before, after, rows_before = 0 AS new
FROM states
WHERE before IS DISTINCT FROM after
