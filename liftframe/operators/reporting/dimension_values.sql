SELECT *, row_number() OVER in_order::INT AS sort_order
FROM (
    SELECT DISTINCT
        experiment_id,
        unnest(['device', 'acquisition_channel', 'experiment_date']) AS dimension,
        unnest([device, acquisition_channel, experiment_date::VARCHAR]) AS segment
    FROM {{units}}
)
WINDOW in_order AS (PARTITION BY experiment_id, dimension ORDER BY segment NULLS FIRST)
