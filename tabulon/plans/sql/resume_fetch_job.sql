WITH sent AS (
  SELECT request_seq, count(*) AS attempts, max(attempt) AS last,
    min(attempt) FILTER (status = 200 AND body IS NOT NULL AND json_valid(body)) AS good
  FROM payloads GROUP BY request_seq
),
ledger AS (
  SELECT DISTINCT request_seq, coalesce(attempts, 0) AS attempts, good, coalesce(last, 0) + 1 AS next,
    good IS NOT NULL OR request_seq IN (SELECT request_seq FROM observations) AS answered
  FROM requests LEFT JOIN sent USING (request_seq)
)
SELECT request_seq, CASE WHEN answered THEN 'answered' WHEN attempts > 0 THEN 'open' ELSE 'unsent' END AS state,
  attempts, good AS answered_attempt, CASE WHEN NOT answered THEN next END AS next_attempt
FROM ledger
