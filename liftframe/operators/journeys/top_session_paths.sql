WITH turns AS (
    SELECT *
    FROM {{session_events}}
    WHERE event_name IS NOT NULL
    QUALIFY event_name IS DISTINCT FROM
        lag(event_name) OVER (PARTITION BY user_id, session_id ORDER BY event_at, event_id)
), visits AS (
    SELECT device, string_agg(event_name, '>' ORDER BY event_at, event_id) AS path
    FROM turns
    GROUP BY user_id, session_id, device
)
SELECT
    device,
    row_number() OVER (PARTITION BY device ORDER BY count(*) DESC, path)::INT AS path_rank,
    path,
    count(*) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY device) AS session_share
FROM visits
GROUP BY device, path
QUALIFY path_rank <= 20
