-- The ten leading products of the cohort.
WITH a AS (
  SELECT v.* FROM visit_actions v JOIN user_profiles u ON v.user_id = u.user_id
  WHERE v.date BETWEEN '2017-10-15' AND '2017-10-18' AND u.age BETWEEN 20 AND 40
), ev AS (
  SELECT click_product_id AS id, 0 AS kind, 1 AS w FROM a
  WHERE click_product_id IS NOT NULL AND click_product_id <> 0
  UNION ALL
  SELECT CAST(trim(x) AS BIGINT) AS id, 1 AS kind, 1 AS w
  FROM (SELECT *, unnest(string_split(order_product_ids, ',')) AS x FROM a) o WHERE trim(x) <> ''
  UNION ALL
  SELECT CAST(trim(x) AS BIGINT) AS id, 2 AS kind, 1 AS w
  FROM (SELECT *, unnest(string_split(pay_product_ids, ',')) AS x FROM a) p WHERE trim(x) <> ''
), m AS (
SELECT id AS product_id,
       CAST(sum(CASE WHEN kind = 0 THEN w ELSE 0 END) AS BIGINT) AS click_count,
       CAST(sum(CASE WHEN kind = 1 THEN w ELSE 0 END) AS BIGINT) AS order_count,
       CAST(sum(CASE WHEN kind = 2 THEN w ELSE 0 END) AS BIGINT) AS pay_count
FROM ev GROUP BY id
), r AS (SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, product_id) AS INT) AS rank, * FROM m)
SELECT rank, product_id, click_count, order_count, pay_count FROM r WHERE rank <= 10
