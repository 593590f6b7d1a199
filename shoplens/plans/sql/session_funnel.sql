-- Per log date: sessions, and those that clicked, ordered and paid that date.
WITH s AS (
  SELECT date, session_id,
         bool_or(click_category_id IS NOT NULL AND click_category_id <> 0) AS c,
         bool_or(order_category_ids IS NOT NULL AND order_category_ids <> '') AS o,
         bool_or(pay_category_ids IS NOT NULL AND pay_category_ids <> '') AS p
  FROM visit_actions GROUP BY 1, 2
)
SELECT date, count(*) AS sessions, count(*) FILTER (WHERE c) AS clicked, count(*) FILTER (WHERE o) AS ordered,
       count(*) FILTER (WHERE p) AS paid
FROM s GROUP BY date
