SELECT * FROM {{results_by: acquisition_channel}} ORDER BY ALL NULLS FIRST
