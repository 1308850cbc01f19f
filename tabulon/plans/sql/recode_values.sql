WITH t AS (
  SELECT request_seq, rec_pos,
    regexp_replace(C1_NM, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS n1,
    regexp_replace(C2_NM, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS n2
  FROM observations
)
SELECT request_seq, rec_pos,
  CASE n1 WHEN '전국' THEN 'national' ELSE n1 END AS C1_NM,
  CASE n2 WHEN '남자' THEN 'male' WHEN '여자' THEN 'female' WHEN '계' THEN 'total' ELSE n2 END AS C2_NM
FROM t
