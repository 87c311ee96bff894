SELECT
    summary, experiment_id, segment, variant,
    count(*) AS users, count(*) FILTER (purchased = 1) AS purchasers
FROM (
    SELECT
        *,
        unnest([
            'experiment_summary', 'funnel_summary', 'segment_results', 'daily_experiment_results'
        ]) AS summary,
        unnest([NULL, NULL, device, experiment_date::VARCHAR]) AS segment
    FROM {{units}}
)
GROUP BY ALL
