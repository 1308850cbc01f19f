SELECT CASE r.source WHEN 'population' THEN 1 ELSE 2 END AS source_pos, r.source,
  o.request_seq, o.rec_pos, o.TBL_ID, o.ITM_ID, o.C1, o.PRD_DE, o.DT
FROM observations o JOIN requests r ON o.request_seq = r.request_seq
WHERE r.source IN ('population', 'households')
