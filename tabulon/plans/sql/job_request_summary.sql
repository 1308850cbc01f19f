WITH finals AS (
  SELECT request_seq, count(*) AS attempts, arg_max_null(status, attempt) AS last_status
  FROM payloads
  GROUP BY request_seq
),
landed AS (
  SELECT request_seq, count(*) AS n FROM (SELECT DISTINCT request_seq, rec_pos FROM observations) GROUP BY request_seq
)
SELECT r.job_id, r.source,
  count(*) AS requests,
  coalesce(sum(f.attempts), 0) AS attempts,
  count(*) FILTER (WHERE f.request_seq IS NOT NULL AND (f.last_status IS NULL OR f.last_status <> 200)) AS failed,
  coalesce(sum(l.n), 0) AS landed,
  min(r.requested_at) AS first_at,
  max(r.requested_at) AS last_at
FROM requests r
LEFT JOIN finals f ON r.request_seq = f.request_seq
LEFT JOIN landed l ON r.request_seq = l.request_seq
GROUP BY r.job_id, r.source
