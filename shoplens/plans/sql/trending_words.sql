-- Per UTC day after the first, the ten words that rose most against the calendar day before.
WITH l AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, value FROM text_lines),
t AS (SELECT day, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN [] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM l WHERE value IS NOT NULL),
c AS (SELECT day, word, count(*) AS count FROM t WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY 1, 2),
b AS (SELECT c.day, c.word, c.count, coalesce(p.count, 0) AS before FROM c LEFT JOIN c p ON p.word = c.word AND p.day = c.day - 1
      WHERE c.day > (SELECT min(day) FROM l)),
s AS (SELECT *, (count - before) * (count - before) / (count + before) AS score FROM b WHERE count > before),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, word) AS INT) AS rank FROM s)
SELECT day, rank, word, count, before, score FROM r WHERE rank <= 10
