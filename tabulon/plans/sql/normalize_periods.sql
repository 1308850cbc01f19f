WITH d AS (
  SELECT DISTINCT PRD_DE AS raw, regexp_replace(PRD_DE, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS p
  FROM observations
),
q AS (
  SELECT raw, p,
    CASE
      WHEN regexp_full_match(p, '[0-9]{4}\.[1-4]/4') THEN CAST(substr(p, 6, 1) AS INT)
      WHEN regexp_full_match(p, '[0-9]{4}[Qq][1-4]') THEN CAST(substr(p, 6, 1) AS INT)
      WHEN regexp_full_match(p, '[0-9]{4}0[1-4]') THEN CAST(substr(p, 6, 1) AS INT)
      WHEN regexp_full_match(p, '[0-9]{4}[1-4]') THEN CAST(substr(p, 5, 1) AS INT)
      WHEN regexp_full_match(p, '[0-9]{4}') THEN 4
      WHEN regexp_full_match(p, '[0-9]{4}06') THEN 2
      WHEN regexp_full_match(p, '[0-9]{4}09') THEN 3
      WHEN regexp_full_match(p, '[0-9]{4}12') THEN 4
    END AS quarter
  FROM d
)
SELECT raw,
  CASE WHEN quarter IS NULL THEN p ELSE substr(p, 1, 4) || '.' || quarter || '/4' END AS label,
  CASE WHEN quarter IS NULL THEN NULL ELSE CAST(substr(p, 1, 4) AS INT) END AS year,
  quarter
FROM q
