WITH /*CURRENT_CELLS*/,
h AS (
  SELECT DISTINCT tbl_id, code,
    regexp_replace(group_nm, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS group_nm,
    regexp_replace(detail_nm, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS detail_nm,
    CAST(display_order AS INT) AS display_order
  FROM hierarchy_codes
  WHERE group_nm IS NOT NULL
)
SELECT c.TBL_ID, c.ITM_ID, c.C1, c.C2, c.PRD_DE, h.group_nm, h.detail_nm, h.display_order, c.value
FROM cells c JOIN h ON c.TBL_ID = h.tbl_id AND c.C2 = h.code
