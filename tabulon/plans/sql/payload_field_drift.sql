WITH last AS (
  SELECT request_seq, arg_max_null(status, attempt) AS status, arg_max_null(body, attempt) AS body
  FROM payloads
  WHERE request_seq IN (SELECT request_seq FROM requests WHERE provider = 'cube')
  GROUP BY request_seq
),
bodies AS (
  SELECT request_seq, CAST(CAST(body AS JSON) AS JSON[]) AS arr
  FROM last
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(CAST(body AS JSON)) = 'ARRAY' AND json_array_length(CAST(body AS JSON)) > 0
),
elems AS (SELECT request_seq, unnest(arr) AS e FROM bodies),
landable AS (SELECT request_seq FROM elems GROUP BY request_seq HAVING bool_and(json_type(e) = 'OBJECT')),
checks AS (
  SELECT json_extract_string(e, '$.TBL_ID') AS TBL_ID, e,
    -- Fields every cube record should carry as a JSON string.
    unnest(['ORG_ID', 'TBL_ID', 'PRD_SE', 'PRD_DE', 'C1', 'C1_NM', 'ITM_ID', 'ITM_NM', 'UNIT_NM', 'DT', 'LST_CHN_DE']) AS field
  FROM elems
  WHERE request_seq IN (SELECT request_seq FROM landable)
),
per_field AS (SELECT TBL_ID, field, json_extract(e, '$.' || field) AS x FROM checks)
SELECT TBL_ID, field, count(*) AS records,
  count(*) FILTER (WHERE x IS NULL) AS missing,
  count(*) FILTER (WHERE x IS NOT NULL AND json_type(x) <> 'VARCHAR') AS wrong_type
FROM per_field
GROUP BY TBL_ID, field
HAVING count(*) FILTER (WHERE x IS NULL) > 0 OR count(*) FILTER (WHERE x IS NOT NULL AND json_type(x) <> 'VARCHAR') > 0
