WITH /*CURRENT_CELLS*/,
keyed_periods AS (
  SELECT *,
    CASE
      WHEN PRD_SE = 'Y' AND regexp_full_match(PRD_DE, '[0-9]{4}') THEN CAST(PRD_DE AS INT) * 100
      WHEN PRD_SE = 'M' AND regexp_full_match(PRD_DE, '[0-9]{4}(0[1-9]|1[0-2])')
        THEN CAST(substr(PRD_DE, 1, 4) AS INT) * 100 + CAST(substr(PRD_DE, 5, 2) AS INT)
      WHEN PRD_SE = 'Q' AND regexp_full_match(PRD_DE, '[0-9]{4}(\.[1-4]/4|[Qq][1-4]|0[1-4]|[1-4])')
        THEN CAST(substr(PRD_DE, 1, 4) AS INT) * 100 + CAST(regexp_extract(PRD_DE, '([1-4])(/4)?$', 1) AS INT)
    END AS k
  FROM cells
),
labelled AS (
  SELECT *, CASE WHEN PRD_SE = 'Q' THEN substr(PRD_DE, 1, 4) || '.' || CAST(k % 100 AS VARCHAR) || '/4' ELSE PRD_DE END AS period
  FROM keyed_periods
  WHERE k IS NOT NULL
),
ranks AS (
  SELECT TBL_ID, k, dense_rank() OVER (PARTITION BY TBL_ID ORDER BY k DESC) AS period_rank
  FROM (SELECT DISTINCT TBL_ID, k FROM labelled)
),
dedup AS (
  SELECT TBL_ID, ITM_ID, C1, C2, C3, period, k,
    arg_max_null(value, (loaded_at, request_seq, rec_pos)) AS value
  FROM labelled
  GROUP BY TBL_ID, ITM_ID, C1, C2, C3, period, k
)
SELECT d.TBL_ID, d.ITM_ID, d.C1, d.C2, d.C3, d.period, CAST(r.period_rank AS INT) AS period_rank, d.value
FROM dedup d JOIN ranks r ON d.TBL_ID = r.TBL_ID AND d.k = r.k
WHERE r.period_rank <= 5
