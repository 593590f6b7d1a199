-- Every action row plus seconds since the first parsed time of its session.
WITH t AS (SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM visit_actions),
s AS (SELECT session_id, min(ts) AS start_ts FROM t GROUP BY 1)
SELECT t.date, t.user_id, t.session_id, t.page_id, t.action_time, t.search_keyword, t.click_category_id, t.click_product_id, t.order_category_ids, t.order_product_ids, t.pay_category_ids, t.pay_product_ids, t.city_id,
       CAST(epoch(t.ts) - epoch(s.start_ts) AS BIGINT) AS seconds_from_start
FROM t LEFT JOIN s ON t.session_id = s.session_id
