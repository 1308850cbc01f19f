SELECT DT,
  CASE WHEN regexp_full_match(regexp_replace(DT, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
       THEN CAST(regexp_replace(DT, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS DOUBLE) END AS value,
  coalesce(CASE WHEN regexp_full_match(regexp_replace(DT, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
       THEN CAST(regexp_replace(DT, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS DOUBLE) END, 0.0) AS value_or_zero,
  count(*) AS rows
FROM observations
GROUP BY DT
