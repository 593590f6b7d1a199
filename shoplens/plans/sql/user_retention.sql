-- Users first seen on a date, and how many of them have a row so many days later.
WITH d AS (SELECT DISTINCT user_id, CAST(date AS DATE) AS day FROM visit_actions WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_date FROM d GROUP BY 1),
n AS (SELECT first_date, count(*) AS new_users FROM f GROUP BY 1)
SELECT f.first_date, CAST(d.day - f.first_date AS INT) AS days_later, n.new_users, count(*) AS returned, count(*) / n.new_users AS rate
FROM d JOIN f ON d.user_id = f.user_id JOIN n ON n.first_date = f.first_date GROUP BY 1, 2, 3
