WITH /*CURRENT_CELLS*/
SELECT TBL_ID, ITM_ID, C1, C2, C3, PRD_DE, DT, value, loaded_at FROM cells
