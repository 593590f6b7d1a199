-- The ten leading categories of the 2017-10-15..18, age 20-40 cohort: clicks,
-- then orders, then payments, all descending, ties by category id.
WITH a AS (
  SELECT v.* FROM visit_actions v JOIN user_profiles u ON v.user_id = u.user_id
  WHERE v.date BETWEEN '2017-10-15' AND '2017-10-18' AND u.age BETWEEN 20 AND 40
), c AS (
  SELECT click_category_id AS id, count(*) AS n FROM a
  WHERE click_category_id IS NOT NULL AND click_category_id <> 0 GROUP BY 1
), o AS (
  SELECT CAST(trim(x) AS BIGINT) AS id, count(*) AS n
  FROM (SELECT unnest(string_split(order_category_ids, ',')) AS x FROM a) t WHERE trim(x) <> '' GROUP BY 1
), p AS (
  SELECT CAST(trim(x) AS BIGINT) AS id, count(*) AS n
  FROM (SELECT unnest(string_split(pay_category_ids, ',')) AS x FROM a) t WHERE trim(x) <> '' GROUP BY 1
), ids AS (SELECT id FROM c UNION SELECT id FROM o UNION SELECT id FROM p),
m AS (
  SELECT ids.id AS category_id, CAST(coalesce(c.n, 0) AS BIGINT) AS click_count,
         CAST(coalesce(o.n, 0) AS BIGINT) AS order_count, CAST(coalesce(p.n, 0) AS BIGINT) AS pay_count
  FROM ids LEFT JOIN c ON ids.id = c.id LEFT JOIN o ON ids.id = o.id LEFT JOIN p ON ids.id = p.id
)
SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INT) AS rank,
       category_id, click_count, order_count, pay_count
FROM m ORDER BY rank LIMIT 10
