-- Per log date: distinct users and action rows.
SELECT date, count(DISTINCT user_id) AS users, count(*) AS actions FROM visit_actions GROUP BY date
