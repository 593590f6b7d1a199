-- Per log date: active users and users first seen that date.
WITH u AS (SELECT DISTINCT user_id, date FROM visit_actions WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(date) AS first_date FROM u GROUP BY 1)
SELECT u.date, count(*) AS users, CAST(sum(CASE WHEN u.date = f.first_date THEN 1 ELSE 0 END) AS BIGINT) AS new_users
FROM u JOIN f ON u.user_id = f.user_id GROUP BY u.date
