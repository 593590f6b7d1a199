-- Action rows of the cohort, one per matching profile row.
SELECT v.date, v.user_id, v.session_id, v.page_id, v.action_time, v.search_keyword, v.click_category_id, v.click_product_id, v.order_category_ids, v.order_product_ids, v.pay_category_ids, v.pay_product_ids, v.city_id
FROM visit_actions v JOIN user_profiles u ON v.user_id = u.user_id
WHERE v.date BETWEEN '2017-10-15' AND '2017-10-18' AND u.age BETWEEN 20 AND 40
