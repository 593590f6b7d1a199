-- One row per profiled user: agreed age and city, and behaviour over the whole log.
WITH u AS (SELECT user_id, CASE WHEN count(DISTINCT age) = 1 THEN min(age) END AS age,
                  CASE WHEN count(DISTINCT city) = 1 THEN min(city) END AS city FROM user_profiles GROUP BY 1),
a AS (SELECT user_id, count(DISTINCT session_id) AS sessions, count(DISTINCT date) AS active_days, max(date) AS last_date,
             count(*) FILTER (click_category_id <> 0) AS clicks, count(*) FILTER (order_category_ids <> '') AS orders,
             count(*) FILTER (pay_category_ids <> '') AS pays FROM visit_actions GROUP BY 1),
c AS (SELECT user_id, click_category_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) AS place
      FROM visit_actions WHERE click_category_id <> 0 GROUP BY 1, 2)
SELECT u.user_id, u.age, u.city, coalesce(a.sessions, 0) AS sessions, coalesce(a.active_days, 0) AS active_days, a.last_date,
       coalesce(a.clicks, 0) AS clicks, coalesce(a.orders, 0) AS orders, coalesce(a.pays, 0) AS pays, c.click_category_id AS favourite_category
FROM u LEFT JOIN a ON a.user_id = u.user_id LEFT JOIN c ON c.user_id = u.user_id AND c.place = 1
