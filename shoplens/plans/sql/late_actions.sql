-- Rows filed under a date other than the date of their parsed time, per (date, action date).
WITH t AS (SELECT date, CAST(CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS DATE) AS action_date FROM visit_actions)
SELECT date, action_date, count(*) AS rows FROM t
WHERE action_date IS NOT NULL AND date <> strftime(action_date, '%Y-%m-%d') GROUP BY 1, 2
