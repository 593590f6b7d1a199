-- Total occurrences per token of the topic feed.
WITH t AS (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN [] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines WHERE value IS NOT NULL AND channel = 'topic')
SELECT word, count(*) AS count FROM t GROUP BY word
