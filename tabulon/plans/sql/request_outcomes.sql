WITH last AS (
  SELECT request_seq, count(*) AS attempts,
    arg_max_null(status, attempt) AS status,
    arg_max_null(body, attempt) AS body
  FROM payloads
  GROUP BY request_seq
),
parsed AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS j FROM last
),
shaped AS (
  SELECT *,
    json_type(j) = 'ARRAY' AS is_array,
    json_type(j) = 'OBJECT' AND list_contains(json_keys(j), 'err') AS has_err,
    json_type(j) = 'OBJECT' AND list_contains(json_keys(j), 'response') AS is_envelope,
    json_extract_string(j, '$.response.header.resultCode') AS result_code,
    json_extract(j, '$.response.body.items.item') AS item
  FROM parsed
),
counted AS (
  SELECT *,
    CASE WHEN json_type(item) = 'ARRAY' THEN json_array_length(item)
         WHEN item IS NOT NULL AND json_type(item) <> 'NULL' THEN 1 ELSE 0 END AS n_items
  FROM shaped
)
SELECT c.request_seq, r.provider, CAST(c.attempts AS INT) AS attempts, CAST(c.status AS INT) AS last_status,
  CASE
    WHEN c.status IS NULL OR c.status <> 200 THEN 'failed'
    WHEN c.j IS NULL THEN 'unparseable'
    WHEN coalesce(c.has_err, false) OR (coalesce(c.is_envelope, false) AND coalesce(c.result_code = '00', false) = false) THEN 'error'
    WHEN (coalesce(c.is_array, false) AND json_array_length(c.j) = 0) OR (coalesce(c.is_envelope, false) AND c.n_items = 0) THEN 'empty'
    ELSE 'ok'
  END AS outcome,
  CAST(CASE WHEN c.j IS NULL THEN 0
            WHEN c.is_array THEN json_array_length(c.j)
            WHEN c.is_envelope THEN c.n_items
            ELSE 0 END AS INT) AS records
FROM counted c LEFT JOIN requests r ON r.request_seq = c.request_seq
