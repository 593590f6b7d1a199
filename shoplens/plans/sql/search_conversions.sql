-- Sessions per normalised keyword, and those with a later click, order or payment.
WITH t AS (SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM visit_actions),
k AS (SELECT session_id, trim(regexp_replace(lower(nfc_normalize(search_keyword)), '\s+', ' ', 'g')) AS keyword, min(ts) AS searched
      FROM t WHERE ts IS NOT NULL AND search_keyword IS NOT NULL GROUP BY 1, 2)
SELECT keyword, count(*) AS sessions,
       count(*) FILTER (EXISTS (SELECT 1 FROM t WHERE t.session_id = k.session_id AND t.ts > k.searched AND t.click_category_id <> 0)) AS clicked,
       count(*) FILTER (EXISTS (SELECT 1 FROM t WHERE t.session_id = k.session_id AND t.ts > k.searched AND t.order_category_ids <> '')) AS ordered,
       count(*) FILTER (EXISTS (SELECT 1 FROM t WHERE t.session_id = k.session_id AND t.ts > k.searched AND t.pay_category_ids <> '')) AS paid
FROM k WHERE keyword NOT IN ('', 'null') GROUP BY keyword
