-- Occurrences per token in each 5-second batch of arrival time, socket feed.
WITH t AS (
  SELECT make_timestamptz(CAST(floor(epoch_us(received_at) / 5000000) AS BIGINT) * 5000000) AS batch_start,
         unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN [] ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines WHERE value IS NOT NULL AND channel = 'socket'
)
SELECT batch_start, word, count(*) AS count FROM t GROUP BY 1, 2
