-- Per category over the whole log: counts, orders per click, payments per order.
WITH ev AS (
  SELECT click_category_id AS id, 0 AS kind, 1 AS w FROM visit_actions
  WHERE click_category_id IS NOT NULL AND click_category_id <> 0
  UNION ALL
  SELECT CAST(trim(x) AS BIGINT) AS id, 1 AS kind, 1 AS w
  FROM (SELECT *, unnest(string_split(order_category_ids, ',')) AS x FROM visit_actions) o WHERE trim(x) <> ''
  UNION ALL
  SELECT CAST(trim(x) AS BIGINT) AS id, 2 AS kind, 1 AS w
  FROM (SELECT *, unnest(string_split(pay_category_ids, ',')) AS x FROM visit_actions) p WHERE trim(x) <> ''
), m AS (
SELECT id AS category_id,
       CAST(sum(CASE WHEN kind = 0 THEN w ELSE 0 END) AS BIGINT) AS click_count,
       CAST(sum(CASE WHEN kind = 1 THEN w ELSE 0 END) AS BIGINT) AS order_count,
       CAST(sum(CASE WHEN kind = 2 THEN w ELSE 0 END) AS BIGINT) AS pay_count
FROM ev GROUP BY id
)
SELECT category_id, click_count, order_count, pay_count,
       CASE WHEN click_count <> 0 THEN order_count / click_count END AS order_rate,
       CASE WHEN order_count <> 0 THEN pay_count / order_count END AS pay_rate
FROM m
