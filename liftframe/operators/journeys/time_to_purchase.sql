WITH observed AS (
    SELECT
        experiment_id, variant, assigned_at, TIMESTAMPTZ '2025-04-28 00:00:00+00' AS ends_at,
        min(event_at) FILTER (event_name = 'purchase') AS bought_at
    FROM {{member_events}}
    GROUP BY experiment_id, variant, assigned_at, user_id
), days AS (
    SELECT
        experiment_id,
        variant,
        ({{whole_hours: assigned_at; least(bought_at, ends_at)}} // 24)::INT AS day_no,
        count(*) FILTER (bought_at < ends_at) AS bought,
        count(*) - bought AS censored
    FROM observed
    WHERE assigned_at < ends_at
    GROUP BY experiment_id, variant, day_no
), risks AS (
    SELECT
        experiment_id, variant, day_no, sum(bought + censored) OVER from_here::BIGINT AS at_risk,
        bought, censored
    FROM days
    WINDOW from_here AS (PARTITION BY experiment_id, variant ORDER BY day_no DESC)
)
SELECT *, 1 - product(1 - bought / at_risk) OVER up_to_here AS converted_share
FROM risks
WINDOW up_to_here AS (PARTITION BY experiment_id, variant ORDER BY day_no)
