WITH signups AS (
    SELECT *, count(*) OVER (PARTITION BY signup_week, acquisition_channel) AS cohort_users
    FROM (
        SELECT DISTINCT *, date_trunc('week', {{utc_date: signup_at}})::DATE AS signup_week
        FROM shop_users
    )
)
SELECT
    signup_week,
    acquisition_channel,
    ({{whole_hours: signup_at; event_at}} // 168)::INT AS week_no,
    cohort_users,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (event_name = 'purchase') AS buyers,
    active_users / cohort_users AS retention
FROM signups
JOIN shop_events USING (user_id)
WHERE event_at >= signup_at
GROUP BY signup_week, acquisition_channel, week_no, cohort_users
