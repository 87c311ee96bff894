SELECT * FROM {{results_by: device}} ORDER BY ALL NULLS FIRST
