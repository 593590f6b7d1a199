-- Per product the ten others with the largest share of common users.
WITH o AS (
  SELECT DISTINCT user_id, CAST(trim(x) AS BIGINT) AS product_id
  FROM (SELECT user_id, unnest(string_split(order_product_ids, ',')) AS x FROM visit_actions WHERE user_id IS NOT NULL) t
  WHERE trim(x) <> ''
),
n AS (SELECT product_id, count(*) AS users FROM o GROUP BY 1),
p AS (SELECT a.product_id, b.product_id AS similar_id, count(*) AS common_users
      FROM o a JOIN o b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2 HAVING count(*) >= 2),
s AS (SELECT p.*, p.common_users / (a.users + b.users - p.common_users) AS similarity
      FROM p JOIN n a ON a.product_id = p.product_id JOIN n b ON b.product_id = p.similar_id),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, similar_id) AS rank FROM s)
SELECT product_id, CAST(rank AS INT) AS rank, similar_id, common_users, similarity FROM r WHERE rank <= 10
