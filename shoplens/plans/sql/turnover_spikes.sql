-- Hours whose turnover exceeds mean + 3 deviations of the province's 24 hours before, empty hours filled with 0.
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
h AS (SELECT province_id, date_trunc('hour', timezone('UTC', "timestamp")) AS hour, sum(price) AS turnover FROM o GROUP BY 1, 2),
g AS (SELECT p.province_id, x.hour FROM (SELECT DISTINCT province_id FROM h) p,
             (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h) x),
f AS (SELECT g.*, coalesce(h.turnover, 0) AS turnover FROM g LEFT JOIN h ON h.province_id = g.province_id AND h.hour = g.hour),
w AS (SELECT *, avg(CAST(turnover AS DOUBLE)) OVER before AS mean_before, stddev_pop(CAST(turnover AS DOUBLE)) OVER before AS sd_before,
             count(*) OVER before AS hours
      FROM f WINDOW before AS (PARTITION BY province_id ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT province_id, hour, CAST(turnover AS DECIMAL(28,2)) AS turnover, mean_before, sd_before
FROM w WHERE hours = 24 AND turnover > mean_before + 3 * sd_before
