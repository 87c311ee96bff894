WITH steps AS (SELECT * FROM {{member_events}} WHERE hour_no < 168),
starts AS (
    SELECT experiment_id, user_id, min(event_at) AS started_at
    FROM steps
    WHERE event_name = 'session_start' GROUP BY ALL
), views AS (
    SELECT experiment_id, user_id, min(event_at) AS viewed_at
    FROM steps JOIN starts USING (experiment_id, user_id)
    WHERE event_name = 'product_view' AND event_at >= started_at GROUP BY ALL
), carts AS (
    SELECT experiment_id, user_id, min(event_at) AS carted_at
    FROM steps JOIN views USING (experiment_id, user_id)
    WHERE event_name = 'add_to_cart' AND event_at >= viewed_at GROUP BY ALL
), buys AS (
    SELECT experiment_id, user_id, min(event_at) AS bought_at
    FROM steps JOIN carts USING (experiment_id, user_id)
    WHERE event_name = 'purchase' AND event_at >= carted_at GROUP BY ALL
)
SELECT
    experiment_id, variant, count(*) AS members,
    count(started_at) AS started, count(viewed_at) AS viewed,
    count(carted_at) AS carted, count(bought_at) AS purchased
FROM {{members}}
LEFT JOIN starts USING (experiment_id, user_id)
LEFT JOIN views USING (experiment_id, user_id)
LEFT JOIN carts USING (experiment_id, user_id)
LEFT JOIN buys USING (experiment_id, user_id)
GROUP BY ALL
