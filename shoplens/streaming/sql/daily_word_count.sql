-- Occurrences per token and UTC arrival day, both feeds, stop words removed.
WITH t AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN [] ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines WHERE value IS NOT NULL
)
SELECT day, word, count(*) AS count FROM t WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY 1, 2
