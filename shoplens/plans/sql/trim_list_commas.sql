-- Every action row with one leading and one trailing comma removed from each id list.
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
       regexp_replace(regexp_replace(order_category_ids, '^,', ''), ',$', '') AS order_category_ids, regexp_replace(regexp_replace(order_product_ids, '^,', ''), ',$', '') AS order_product_ids, regexp_replace(regexp_replace(pay_category_ids, '^,', ''), ',$', '') AS pay_category_ids, regexp_replace(regexp_replace(pay_product_ids, '^,', ''), ',$', '') AS pay_product_ids, city_id
FROM visit_actions
