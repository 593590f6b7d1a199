-- Every action row with keyword_empty and keyword_not_empty.
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id,
       (search_keyword IS NULL OR search_keyword = '') AS keyword_empty,
       (search_keyword IS NOT NULL AND search_keyword NOT IN ('', 'null')) AS keyword_not_empty
FROM visit_actions
