-- Valid order messages as typed rows.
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
)
SELECT partition, "offset", order_id, province_id, price, "timestamp" AS ts FROM o
