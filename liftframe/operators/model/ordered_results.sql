SELECT * FROM {{results_by: country}} ORDER BY ALL NULLS FIRST
