-- Per distinct stop word, the socket-feed tokens exactly equal to it.
WITH t AS (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN [] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines WHERE value IS NOT NULL AND channel = 'socket'),
s AS (SELECT DISTINCT word FROM stop_words)
SELECT s.word, CAST(count(t.word) AS BIGINT) AS hits FROM s LEFT JOIN t ON s.word = t.word GROUP BY s.word
