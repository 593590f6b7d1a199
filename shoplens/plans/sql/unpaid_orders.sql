-- Products a user ordered and did not pay for at the time of the last order or later.
WITH t AS (SELECT user_id, order_product_ids, pay_product_ids, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM visit_actions WHERE user_id IS NOT NULL),
o AS (SELECT user_id, trim(x) AS id, max(ts) AS last_ordered FROM (SELECT user_id, ts, unnest(string_split(order_product_ids, ',')) AS x FROM t WHERE ts IS NOT NULL) e
      WHERE trim(x) <> '' GROUP BY user_id, trim(x)),
p AS (SELECT user_id, trim(x) AS id, ts FROM (SELECT user_id, ts, unnest(string_split(pay_product_ids, ',')) AS x FROM t WHERE ts IS NOT NULL) e WHERE trim(x) <> '')
SELECT user_id, CAST(id AS BIGINT) AS product_id, last_ordered FROM o
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = o.user_id AND p.id = o.id AND p.ts >= o.last_ordered)
