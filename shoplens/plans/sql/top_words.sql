-- The twenty most frequent tokens of both feeds, stop words removed.
WITH t AS (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN [] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines WHERE value IS NOT NULL),
c AS (SELECT word, count(*) AS count FROM t WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INT) AS rank, * FROM c)
SELECT rank, word, count FROM r WHERE rank <= 20
