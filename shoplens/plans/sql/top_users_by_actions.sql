-- The twenty users with the most action rows.
WITH c AS (SELECT user_id, count(*) AS actions FROM visit_actions WHERE user_id IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY actions DESC, user_id) AS INT) AS rank, * FROM c)
SELECT rank, user_id, actions FROM r WHERE rank <= 20
