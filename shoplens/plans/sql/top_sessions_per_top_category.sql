-- For each of the ten leading cohort categories, the ten sessions with the most clicks on it.
WITH a AS (
  SELECT v.* FROM visit_actions v JOIN user_profiles u ON v.user_id = u.user_id
  WHERE v.date BETWEEN '2017-10-15' AND '2017-10-18' AND u.age BETWEEN 20 AND 40
), ev AS (
  SELECT click_category_id AS id, 0 AS kind FROM a WHERE click_category_id IS NOT NULL AND click_category_id <> 0
  UNION ALL
  SELECT CAST(trim(x) AS BIGINT), 1 FROM (SELECT unnest(string_split(order_category_ids, ',')) AS x FROM a) o WHERE trim(x) <> ''
  UNION ALL
  SELECT CAST(trim(x) AS BIGINT), 2 FROM (SELECT unnest(string_split(pay_category_ids, ',')) AS x FROM a) p WHERE trim(x) <> ''
), m AS (
  SELECT id AS category_id, count(*) FILTER (WHERE kind = 0) AS c, count(*) FILTER (WHERE kind = 1) AS o,
         count(*) FILTER (WHERE kind = 2) AS p
  FROM ev GROUP BY id
), top AS (
  SELECT CAST(row_number() OVER (ORDER BY c DESC, o DESC, p DESC, category_id) AS INT) AS category_rank, category_id
  FROM m QUALIFY category_rank <= 10
), s AS (
  SELECT t.category_rank, t.category_id, a.session_id, count(*) AS clicks
  FROM a JOIN top t ON a.click_category_id = t.category_id GROUP BY 1, 2, 3
)
SELECT category_rank, category_id,
       CAST(row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id) AS INT) AS rank,
       session_id, clicks
FROM s QUALIFY rank <= 10
