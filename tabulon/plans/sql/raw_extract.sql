SELECT o.TBL_ID, o.C1, o.C1_NM, o.ITM_ID, o.PRD_DE, o.DT
FROM observations o JOIN requests r ON o.request_seq = r.request_seq
WHERE r.source = 'households' AND o.PRD_SE = 'Y'
  AND regexp_replace(o.C1, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') IN ('00', '11')
