WITH RECURSIVE visitors AS (
    SELECT DISTINCT session_id, user_id FROM shop_events WHERE session_id <> ''
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM visitors a
    JOIN visitors b USING (session_id)
    WHERE a.user_id <> b.user_id
), reached AS (
    SELECT user_id, other FROM links
    UNION
    SELECT reached.user_id, links.other FROM reached JOIN links ON links.user_id = reached.other
), clusters AS (
    SELECT user_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY user_id
), mixed AS (
    SELECT cluster_id, experiment_id
    FROM clusters
    JOIN shop_assignments USING (user_id)
    WHERE variant IN ('control', 'treatment')
    GROUP BY ALL
    HAVING count(DISTINCT variant) = 2
)
SELECT clusters.*, count(experiment_id) AS mixed_experiments
FROM clusters
LEFT JOIN mixed USING (cluster_id)
GROUP BY ALL
