SELECT * FROM {{experiment_summary}} WHERE variant = 'treatment'
