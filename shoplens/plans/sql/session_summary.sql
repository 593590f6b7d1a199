-- One summary row per session.
WITH t AS (SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM visit_actions)
SELECT session_id, min(user_id) AS user_id, count(*) AS actions, min(ts) AS first_time, max(ts) AS last_time,
       CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS duration_seconds,
       count(*) FILTER (WHERE click_category_id IS NOT NULL AND click_category_id <> 0) AS clicks,
       count(*) FILTER (WHERE order_category_ids IS NOT NULL AND order_category_ids <> '') AS orders,
       count(*) FILTER (WHERE pay_category_ids IS NOT NULL AND pay_category_ids <> '') AS pays
FROM t GROUP BY session_id
