-- Per hour of parsed action time: actions, clicks, orders, payments.
WITH t AS (SELECT *, strftime(CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END, '%Y-%m-%d_%H') AS hour FROM visit_actions)
SELECT hour, count(*) AS actions,
       count(*) FILTER (WHERE click_category_id IS NOT NULL AND click_category_id <> 0) AS clicks,
       count(*) FILTER (WHERE order_category_ids IS NOT NULL AND order_category_ids <> '') AS orders,
       count(*) FILTER (WHERE pay_category_ids IS NOT NULL AND pay_category_ids <> '') AS pays
FROM t WHERE hour IS NOT NULL GROUP BY hour
