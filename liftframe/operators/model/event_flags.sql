SELECT user_id, max(COLUMNS(* EXCLUDE (event_id, user_id)))
FROM {{step_indicators}}
GROUP BY user_id
