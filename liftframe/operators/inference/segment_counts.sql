-- Arm sizes and conversions for every value of each attribute and of the assignment date.
SELECT
    experiment_id, dimension, segment,
    count(*) FILTER (c) AS nc, count(*) FILTER (c AND purchased = 1) AS xc,
    count(*) FILTER (t) AS nt, count(*) FILTER (t AND purchased = 1) AS xt,
    xt / nullif(nt, 0) - xc / nullif(nc, 0) AS lift
FROM (
    SELECT
        *,
        unnest(['device', 'acquisition_channel', 'country', 'experiment_date']) AS dimension,
        unnest([device, acquisition_channel, country, experiment_date::VARCHAR]) AS segment
    FROM {{arm_units}}
)
GROUP BY experiment_id, dimension, segment
