WITH /*CURRENT_CELLS*/,
per_cell AS (
  SELECT TBL_ID, ITM_ID, k1 AS C1, k2 AS C2, k3 AS C3, kp AS PRD_DE,
    count(DISTINCT DT) + max(CASE WHEN DT IS NULL THEN 1 ELSE 0 END) AS versions,
    count(*) AS rows,
    arg_min_null(DT, (loaded_at, request_seq, rec_pos)) AS first_dt,
    arg_max_null(DT, (loaded_at, request_seq, rec_pos)) AS last_dt,
    min(loaded_at) AS first_loaded,
    max(loaded_at) AS last_loaded
  FROM keyed
  GROUP BY ALL
)
SELECT * FROM per_cell WHERE versions >= 2
