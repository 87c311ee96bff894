SELECT
    experiment_id,
    dimension,
    segment,
    if(dimension = 'overall', 'All users', replace(upper(segment[:1]) || segment[2:], '_', ' '))
        AS label,
    variant,
    count(*) AS users,
    count(*) FILTER (purchased = 1) AS purchasers,
    {{rounded_ratio: 100 * purchasers; users; 2}} AS conversion_pct
FROM (
    SELECT
        *,
        unnest(['device', 'channel', 'overall']) AS dimension,
        unnest([device, acquisition_channel, NULL]) AS segment
    FROM {{units}}
)
GROUP BY experiment_id, dimension, segment, variant
