-- Per page pair A -> B: jumps from A to the session's next action (by parsed time, then page) on B,
-- views of A, and their ratio.
WITH t AS (
  SELECT session_id, page_id,
         CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM visit_actions
), p AS (
  SELECT page_id, lag(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS prev_page
  FROM t WHERE ts IS NOT NULL
), v AS (SELECT page_id, count(*) AS n FROM t WHERE ts IS NOT NULL GROUP BY 1)
SELECT p.prev_page AS from_page, p.page_id AS to_page, count(*) AS jumps, v.n AS from_views,
       count(*) / v.n AS rate
FROM p JOIN v ON p.prev_page = v.page_id
WHERE p.prev_page IS NOT NULL
GROUP BY p.prev_page, p.page_id, v.n
