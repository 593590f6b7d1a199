-- Every action row plus its strictly parsed time, canonical text, date and day key.
WITH t AS (SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM visit_actions)
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id, ts AS action_ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS action_text,
       CAST(ts AS DATE) AS action_day, strftime(ts, '%Y%m%d') AS day_key
FROM t
