-- Total occurrences per token of the socket feed, stop words removed.
WITH t AS (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN [] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines WHERE value IS NOT NULL AND channel = 'socket')
SELECT word, count(*) AS count FROM t WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY word
