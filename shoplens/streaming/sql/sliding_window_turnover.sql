-- Orders and turnover per province in 5 s windows sliding every 3 s.
WITH m AS (SELECT *, decode(value) AS v FROM order_messages),
j AS (
  SELECT *, coalesce(CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN
           json_type(v, '$.orderId') = 'VARCHAR'
           AND json_type(v, '$.provinceId') IN ('BIGINT', 'UBIGINT')
           AND json_type(v, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') END, false) AS valid
  FROM m
),
o AS (
  SELECT partition, "offset", "timestamp",
         json_extract_string(v, '$.orderId') AS order_id,
         CAST(json_extract(v, '$.provinceId') AS INTEGER) AS province_id,
         CAST(CAST(json_extract(v, '$.price') AS DOUBLE) AS DECIMAL(18,2)) AS price
  FROM (SELECT * FROM j WHERE valid) jv
),
s AS (SELECT *, CAST(floor(epoch_us("timestamp") / 3000000) AS BIGINT) AS k FROM o),
w AS (SELECT *, unnest([k, k - 1]) AS start_k FROM s)
SELECT make_timestamptz(start_k * 3000000) AS window_start, make_timestamptz(start_k * 3000000 + 5000000) AS window_end,
       province_id, count(*) AS orders, CAST(sum(price) AS DECIMAL(28,2)) AS turnover
FROM w WHERE epoch_us("timestamp") < start_k * 3000000 + 5000000
GROUP BY 1, 2, 3
