-- What each column of the action log holds.
SELECT 'date' AS column_name, count(*) AS row_count, count(*) - count(date) AS nulls, count(*) FILTER (rtrim(date, ' ') = '') AS blanks, count(DISTINCT date) AS distinct_values, CAST(min(date) AS VARCHAR) AS least, CAST(max(date) AS VARCHAR) AS greatest FROM visit_actions
UNION ALL SELECT 'user_id' AS column_name, count(*) AS row_count, count(*) - count(user_id) AS nulls, 0 AS blanks, count(DISTINCT user_id) AS distinct_values, CAST(min(user_id) AS VARCHAR) AS least, CAST(max(user_id) AS VARCHAR) AS greatest FROM visit_actions
UNION ALL SELECT 'session_id' AS column_name, count(*) AS row_count, count(*) - count(session_id) AS nulls, count(*) FILTER (rtrim(session_id, ' ') = '') AS blanks, count(DISTINCT session_id) AS distinct_values, CAST(min(session_id) AS VARCHAR) AS least, CAST(max(session_id) AS VARCHAR) AS greatest FROM visit_actions
UNION ALL SELECT 'page_id' AS column_name, count(*) AS row_count, count(*) - count(page_id) AS nulls, 0 AS blanks, count(DISTINCT page_id) AS distinct_values, CAST(min(page_id) AS VARCHAR) AS least, CAST(max(page_id) AS VARCHAR) AS greatest FROM visit_actions
UNION ALL SELECT 'action_time' AS column_name, count(*) AS row_count, count(*) - count(action_time) AS nulls, count(*) FILTER (rtrim(action_time, ' ') = '') AS blanks, count(DISTINCT action_time) AS distinct_values, CAST(min(action_time) AS VARCHAR) AS least, CAST(max(action_time) AS VARCHAR) AS greatest FROM visit_actions
UNION ALL SELECT 'search_keyword' AS column_name, count(*) AS row_count, count(*) - count(search_keyword) AS nulls, count(*) FILTER (rtrim(search_keyword, ' ') = '') AS blanks, count(DISTINCT search_keyword) AS distinct_values, CAST(min(search_keyword) AS VARCHAR) AS least, CAST(max(search_keyword) AS VARCHAR) AS greatest FROM visit_actions
UNION ALL SELECT 'click_category_id' AS column_name, count(*) AS row_count, count(*) - count(click_category_id) AS nulls, 0 AS blanks, count(DISTINCT click_category_id) AS distinct_values, CAST(min(click_category_id) AS VARCHAR) AS least, CAST(max(click_category_id) AS VARCHAR) AS greatest FROM visit_actions
UNION ALL SELECT 'click_product_id' AS column_name, count(*) AS row_count, count(*) - count(click_product_id) AS nulls, 0 AS blanks, count(DISTINCT click_product_id) AS distinct_values, CAST(min(click_product_id) AS VARCHAR) AS least, CAST(max(click_product_id) AS VARCHAR) AS greatest FROM visit_actions
UNION ALL SELECT 'order_category_ids' AS column_name, count(*) AS row_count, count(*) - count(order_category_ids) AS nulls, count(*) FILTER (rtrim(order_category_ids, ' ') = '') AS blanks, count(DISTINCT order_category_ids) AS distinct_values, CAST(min(order_category_ids) AS VARCHAR) AS least, CAST(max(order_category_ids) AS VARCHAR) AS greatest FROM visit_actions
UNION ALL SELECT 'order_product_ids' AS column_name, count(*) AS row_count, count(*) - count(order_product_ids) AS nulls, count(*) FILTER (rtrim(order_product_ids, ' ') = '') AS blanks, count(DISTINCT order_product_ids) AS distinct_values, CAST(min(order_product_ids) AS VARCHAR) AS least, CAST(max(order_product_ids) AS VARCHAR) AS greatest FROM visit_actions
UNION ALL SELECT 'pay_category_ids' AS column_name, count(*) AS row_count, count(*) - count(pay_category_ids) AS nulls, count(*) FILTER (rtrim(pay_category_ids, ' ') = '') AS blanks, count(DISTINCT pay_category_ids) AS distinct_values, CAST(min(pay_category_ids) AS VARCHAR) AS least, CAST(max(pay_category_ids) AS VARCHAR) AS greatest FROM visit_actions
UNION ALL SELECT 'pay_product_ids' AS column_name, count(*) AS row_count, count(*) - count(pay_product_ids) AS nulls, count(*) FILTER (rtrim(pay_product_ids, ' ') = '') AS blanks, count(DISTINCT pay_product_ids) AS distinct_values, CAST(min(pay_product_ids) AS VARCHAR) AS least, CAST(max(pay_product_ids) AS VARCHAR) AS greatest FROM visit_actions
UNION ALL SELECT 'city_id' AS column_name, count(*) AS row_count, count(*) - count(city_id) AS nulls, 0 AS blanks, count(DISTINCT city_id) AS distinct_values, CAST(min(city_id) AS VARCHAR) AS least, CAST(max(city_id) AS VARCHAR) AS greatest FROM visit_actions
