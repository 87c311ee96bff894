SELECT 'users' AS relation_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM shop_users)
UNION ALL SELECT 'assignments', count(*) FROM (SELECT DISTINCT * FROM shop_assignments)
UNION ALL SELECT 'events', count(*) FROM (SELECT DISTINCT * FROM shop_events)
UNION ALL SELECT 'orders', count(*) FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL SELECT 'user_funnel', count(*) FROM {{user_funnel}}
UNION ALL SELECT 'funnel_summary', count(*) FROM {{funnel_summary}}
UNION ALL SELECT 'experiment_summary', count(*) FROM {{experiment_summary}}
UNION ALL SELECT 'segment_results', count(*) FROM {{segment_results}}
UNION ALL SELECT 'acquisition_results', count(*) FROM {{acquisition_results}}
UNION ALL SELECT 'daily_experiment_results', count(*) FROM {{daily_experiment_results}}
