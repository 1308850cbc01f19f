WITH last AS (
  SELECT request_seq, count(*) AS attempts,
    arg_max_null(status, attempt) AS status,
    arg_max_null(body, attempt) AS body,
    max(attempt) AS attempt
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
SELECT request_seq, CAST(attempt AS INT) AS attempt, CAST(status AS INT) AS status, reason,
  substr(body, 1, 200) AS body_prefix
FROM (
  SELECT *,
    CASE
      WHEN status IS NULL THEN 'no_response'
      WHEN status <> 200 THEN 'http_error'
      WHEN j IS NULL THEN 'invalid_json'
      WHEN coalesce(has_err, false) OR (coalesce(is_envelope, false) AND coalesce(result_code = '00', false) = false) THEN 'service_error'
      WHEN (coalesce(is_array, false) AND json_array_length(j) = 0) OR (coalesce(is_envelope, false) AND n_items = 0) THEN 'no_records'
    END AS reason
  FROM counted
)
WHERE reason IS NOT NULL
