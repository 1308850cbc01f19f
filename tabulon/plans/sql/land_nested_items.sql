WITH last AS (
  SELECT request_seq, arg_max_null(status, attempt) AS status, arg_max_null(body, attempt) AS body
  FROM payloads
  WHERE request_seq IN (SELECT request_seq FROM requests WHERE provider = 'nested')
  GROUP BY request_seq
),
parsed AS (
  SELECT request_seq, json_extract(CAST(body AS JSON), '$.response.body.items.item') AS item
  FROM last
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
),
lists AS (
  SELECT request_seq,
    CASE WHEN json_type(item) = 'ARRAY' THEN CAST(item AS JSON[])
         WHEN item IS NOT NULL AND json_type(item) <> 'NULL' THEN [item] END AS items
  FROM parsed
),
elems AS (
  SELECT request_seq, unnest(items) AS e, unnest(range(len(items))) AS item_pos
  FROM lists
  WHERE items IS NOT NULL AND len(items) > 0
)
SELECT request_seq, CAST(item_pos AS INT) AS item_pos,
  json_extract_string(e, '$.facilityId') AS facilityId,
  json_extract_string(e, '$.sidoCd') AS sidoCd,
  json_extract_string(e, '$.sidoNm') AS sidoNm,
  json_extract_string(e, '$.sgguCd') AS sgguCd,
  json_extract_string(e, '$.yadmNm') AS yadmNm,
  json_extract_string(e, '$.capacity') AS capacity,
  json_extract_string(e, '$.baseYm') AS baseYm,
  CASE WHEN json_type(e) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(e, '$') END AS value
FROM elems
