SELECT
    experiment_id, variant, grouping(device, acquisition_channel, country)::INT AS rolled_up,
    device, acquisition_channel, country,
    count(*) AS users, count(*) FILTER (purchased = 1) AS purchasers,
    sum(revenue)::DOUBLE AS revenue
FROM {{arm_units}}
GROUP BY experiment_id, variant, CUBE (device, acquisition_channel, country)
