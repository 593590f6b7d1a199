-- Every action row plus the city id zero-padded unless two characters long.
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id,
       CASE WHEN city_id IS NULL THEN NULL WHEN length(CAST(city_id AS VARCHAR)) = 2 THEN CAST(city_id AS VARCHAR)
            ELSE '0' || CAST(city_id AS VARCHAR) END AS city_code
FROM visit_actions
