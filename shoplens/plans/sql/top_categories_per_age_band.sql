-- Per ten-year age band, the five leading categories over the whole log.
WITH a AS (
  SELECT v.*, CAST(floor(u.age / 10) * 10 AS INT) AS age_band
  FROM visit_actions v JOIN user_profiles u ON v.user_id = u.user_id
  WHERE u.age IS NOT NULL AND u.age <> 0
), ev AS (
  SELECT age_band, click_category_id AS id, 0 AS kind, 1 AS w FROM a
  WHERE click_category_id IS NOT NULL AND click_category_id <> 0
  UNION ALL
  SELECT age_band, CAST(trim(x) AS BIGINT) AS id, 1 AS kind, 1 AS w
  FROM (SELECT *, unnest(string_split(order_category_ids, ',')) AS x FROM a) o WHERE trim(x) <> ''
  UNION ALL
  SELECT age_band, CAST(trim(x) AS BIGINT) AS id, 2 AS kind, 1 AS w
  FROM (SELECT *, unnest(string_split(pay_category_ids, ',')) AS x FROM a) p WHERE trim(x) <> ''
), m AS (
SELECT age_band, id AS category_id,
       CAST(sum(CASE WHEN kind = 0 THEN w ELSE 0 END) AS BIGINT) AS click_count,
       CAST(sum(CASE WHEN kind = 1 THEN w ELSE 0 END) AS BIGINT) AS order_count,
       CAST(sum(CASE WHEN kind = 2 THEN w ELSE 0 END) AS BIGINT) AS pay_count
FROM ev GROUP BY age_band, id
), r AS (SELECT CAST(row_number() OVER (PARTITION BY age_band ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INT) AS rank, * FROM m)
SELECT age_band, rank, category_id, click_count, order_count, pay_count FROM r WHERE rank <= 5
