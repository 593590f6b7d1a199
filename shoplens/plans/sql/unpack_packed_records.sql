-- Typed counts of each packed record: the first well-formed piece of each key.
WITH pieces AS (
  SELECT rec_id, i, string_split(regexp_replace(piece, '=+$', ''), '=') AS p
  FROM (SELECT rec_id, unnest(string_split(record, '|')) AS piece,
               unnest(generate_series(1, len(string_split(record, '|')))) AS i
        FROM packed_metrics WHERE record IS NOT NULL AND record <> '') s
), good AS (SELECT rec_id, i, p[1] AS name, p[2] AS val FROM pieces WHERE len(p) = 2),
firsts AS (SELECT rec_id, name, arg_min(val, i) AS val FROM good GROUP BY 1, 2),
typed AS (
  SELECT rec_id, name, CASE WHEN regexp_full_match(val, '[+-]?[0-9]+') THEN TRY_CAST(val AS BIGINT) END AS n
  FROM firsts
)
SELECT r.rec_id,
       max(CASE WHEN t.name = 'categoryid' THEN t.n END) AS category_id,
       max(CASE WHEN t.name = 'clickCount' THEN t.n END) AS click_count,
       max(CASE WHEN t.name = 'orderCount' THEN t.n END) AS order_count,
       max(CASE WHEN t.name = 'payCount' THEN t.n END) AS pay_count
FROM packed_metrics r LEFT JOIN typed t ON r.rec_id = t.rec_id
GROUP BY r.rec_id
