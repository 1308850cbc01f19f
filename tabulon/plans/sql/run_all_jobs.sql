WITH last AS (
  SELECT request_seq, arg_max_null(status, attempt) AS status, arg_max_null(body, attempt) AS body
  FROM payloads GROUP BY request_seq
),
bodies AS (
  SELECT request_seq, provider, CAST(body AS JSON) AS body
  FROM last JOIN (SELECT DISTINCT request_seq, provider FROM requests) USING (request_seq)
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
),
answers AS (
  SELECT request_seq, provider, CASE WHEN provider = 'cube' THEN body ELSE json_extract(body, '$.response.body.items.item') END AS found
  FROM bodies
),
fetched AS (
  SELECT request_seq,
    CASE WHEN json_type(found) = 'ARRAY' THEN
           CASE WHEN provider <> 'cube' OR list_bool_and([json_type(e) = 'OBJECT' FOR e IN CAST(found AS JSON[])]) THEN json_array_length(found) ELSE 0 END
         WHEN provider <> 'cube' AND json_type(found) <> 'NULL' THEN 1 ELSE 0 END AS n
  FROM answers WHERE found IS NOT NULL
),
landed AS (SELECT request_seq, count(DISTINCT rec_pos) AS n FROM observations GROUP BY request_seq),
counted AS (
  SELECT DISTINCT r.request_seq, r.job_id, r.source, r.requested_at, coalesce(l.n, f.n, 0) AS n
  FROM requests r LEFT JOIN landed l USING (request_seq) LEFT JOIN fetched f USING (request_seq)
),
sources AS (
  SELECT job_id, source, sum(n) AS n, arg_max(n, (requested_at, request_seq)) = 0 AS failed
  FROM counted GROUP BY job_id, source
)
SELECT job_id, CASE WHEN bool_or(failed) THEN 'failed' ELSE 'published' END AS status, count(*) AS sources,
  count(*) FILTER (failed) AS failed_sources, CAST(CASE WHEN bool_or(failed) THEN 0 ELSE sum(n) END AS BIGINT) AS records
FROM sources GROUP BY job_id
