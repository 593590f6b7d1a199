-- Per page: actions and distinct sessions.
SELECT page_id, count(*) AS actions, count(DISTINCT session_id) AS sessions FROM visit_actions GROUP BY page_id
