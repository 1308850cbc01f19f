SELECT request_seq, rec_pos, TBL_ID, C1, C2_NM, ITM_ID, PRD_DE, DT
FROM observations
WHERE regexp_replace(C2_NM, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') IN ('남자', '여자')
  AND regexp_replace(PRD_SE, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') = 'Y'
