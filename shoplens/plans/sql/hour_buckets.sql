-- Every action row plus the hour bucket cut from its time text.
WITH t AS (SELECT *, string_split(rtrim(action_time, ' '), ' ') AS pieces FROM visit_actions)
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id,
       CASE WHEN action_time IS NULL THEN NULL
            WHEN rtrim(action_time, ' ') = '' OR len(pieces) < 2 THEN ''
            ELSE pieces[1] || '_' || split_part(pieces[2], ':', 1) END AS hour_bucket
FROM t
