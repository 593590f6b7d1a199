-- Clicks, orders and payments per category for actions logged 2017-10-15 to
-- 2017-10-18 by users with a profile aged 20 to 40 (one count per matching profile).
WITH a AS (
  SELECT v.* FROM visit_actions v JOIN user_profiles u ON v.user_id = u.user_id
  WHERE v.date BETWEEN '2017-10-15' AND '2017-10-18' AND u.age BETWEEN 20 AND 40
), ev AS (
  SELECT click_category_id AS id, 0 AS kind FROM a
  WHERE click_category_id IS NOT NULL AND click_category_id <> 0
  UNION ALL
  SELECT CAST(trim(x) AS BIGINT), 1 FROM (SELECT unnest(string_split(order_category_ids, ',')) AS x FROM a) o
  WHERE trim(x) <> ''
  UNION ALL
  SELECT CAST(trim(x) AS BIGINT), 2 FROM (SELECT unnest(string_split(pay_category_ids, ',')) AS x FROM a) p
  WHERE trim(x) <> ''
)
SELECT id AS category_id,
       CAST(sum(CASE WHEN kind = 0 THEN 1 ELSE 0 END) AS BIGINT) AS click_count,
       CAST(sum(CASE WHEN kind = 1 THEN 1 ELSE 0 END) AS BIGINT) AS order_count,
       CAST(sum(CASE WHEN kind = 2 THEN 1 ELSE 0 END) AS BIGINT) AS pay_count
FROM ev GROUP BY id
