-- Per date the greatest number of sessions open in one second, which is always reached when one opens.
WITH s AS (SELECT session_id, min(CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END) AS a, max(CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END) AS b FROM visit_actions GROUP BY 1 HAVING a IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)) AS DATE) AS date, a, b FROM s),
c AS (SELECT DISTINCT date, greatest(a, CAST(date AS TIMESTAMP)) AS t FROM d),
n AS (SELECT c.date, c.t, (SELECT count(*) FROM s WHERE s.a <= c.t AND s.b >= c.t) AS open_sessions FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY open_sessions DESC, t) AS place FROM n)
SELECT date, open_sessions, t AS peak_time FROM r WHERE place = 1
