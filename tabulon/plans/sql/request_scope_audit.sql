WITH records AS (
  SELECT DISTINCT ON (request_seq, rec_pos) request_seq, TBL_ID AS tbl, trim(ITM_ID) AS item, PRD_SE AS se,
    regexp_replace(PRD_DE, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS prd
  FROM observations
),
joined AS (
  SELECT r.*, q.tbl_id, q.newest_cnt, q.params['itmId'] AS items, trim(q.start_prd) AS s, trim(q.end_prd) AS e
  FROM records r JOIN requests q USING (request_seq) WHERE q.provider = 'cube'
),
numbered AS (
  SELECT *, CASE
    WHEN se = 'Y' AND regexp_full_match(prd, '[0-9]{4}') THEN CAST(prd AS INT)
    WHEN se = 'M' AND regexp_full_match(prd, '[0-9]{4}(0[1-9]|1[0-2])') THEN CAST(left(prd, 4) AS INT) * 12 + CAST(right(prd, 2) AS INT)
    WHEN se = 'Q' AND regexp_full_match(prd, '[0-9]{4}(\.[1-4]/4|[Qq][1-4]|0[1-4]|[1-4])') THEN CAST(left(prd, 4) AS INT) * 4 + CAST(regexp_extract(substr(prd, 5), '[1-4]') AS INT) END AS num, CASE
    WHEN se = 'Y' AND regexp_full_match(s, '[0-9]{4}') THEN CAST(s AS INT)
    WHEN se = 'M' AND regexp_full_match(s, '[0-9]{4}(0[1-9]|1[0-2])') THEN CAST(left(s, 4) AS INT) * 12 + CAST(right(s, 2) AS INT)
    WHEN se = 'Q' AND regexp_full_match(s, '[0-9]{4}(\.[1-4]/4|[Qq][1-4]|0[1-4]|[1-4])') THEN CAST(left(s, 4) AS INT) * 4 + CAST(regexp_extract(substr(s, 5), '[1-4]') AS INT) END AS lo, CASE
    WHEN se = 'Y' AND regexp_full_match(e, '[0-9]{4}') THEN CAST(e AS INT)
    WHEN se = 'M' AND regexp_full_match(e, '[0-9]{4}(0[1-9]|1[0-2])') THEN CAST(left(e, 4) AS INT) * 12 + CAST(right(e, 2) AS INT)
    WHEN se = 'Q' AND regexp_full_match(e, '[0-9]{4}(\.[1-4]/4|[Qq][1-4]|0[1-4]|[1-4])') THEN CAST(left(e, 4) AS INT) * 4 + CAST(regexp_extract(substr(e, 5), '[1-4]') AS INT) END AS hi
  FROM joined
)
SELECT request_seq, count(*) AS records, count(*) FILTER (WHERE num IS NULL) AS unreadable,
  count(DISTINCT (se, num)) FILTER (WHERE num IS NOT NULL) AS periods,
  count(*) FILTER (WHERE num < lo) AS too_early, count(*) FILTER (WHERE num > hi) AS too_late,
  greatest(0, coalesce(periods - max(newest_cnt), 0)) AS extra_periods,
  count(*) FILTER (WHERE items <> 'ALL' AND NOT list_contains(string_split(items, ' '), item)) AS other_items,
  count(*) FILTER (WHERE tbl <> tbl_id) AS other_tables
FROM numbered GROUP BY request_seq
