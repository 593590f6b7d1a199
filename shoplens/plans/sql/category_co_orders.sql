-- Pairs of categories ordered in one action row, with the number of such rows.
WITH r AS (SELECT row_number() OVER () AS rid, order_category_ids FROM visit_actions),
ids AS (
  SELECT DISTINCT rid, CAST(trim(x) AS BIGINT) AS id
  FROM (SELECT rid, unnest(string_split(order_category_ids, ',')) AS x FROM r) t WHERE trim(x) <> ''
)
SELECT a.id AS category_a, b.id AS category_b, count(*) AS rows
FROM ids a JOIN ids b ON a.rid = b.rid AND a.id < b.id
GROUP BY 1, 2
