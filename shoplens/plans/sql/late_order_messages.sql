-- Messages lagging more than a minute behind earlier messages of their partition.
WITH w AS (
  SELECT partition, "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM order_messages
), l AS (SELECT *, CAST(floor((epoch_us(prior) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lag_seconds FROM w)
SELECT partition, "offset", "timestamp", lag_seconds FROM l WHERE lag_seconds > 60
