-- Counts of normalised words of both feeds, normalised stop words removed.
WITH p AS (
  SELECT unnest(regexp_split_to_array(lower(nfc_normalize(value)), '\s+')) AS piece FROM text_lines WHERE value IS NOT NULL
), w AS (SELECT regexp_replace(piece, '^[\pP[:punct:]]+|[\pP[:punct:]]+$', '', 'g') AS word FROM p),
s AS (SELECT regexp_replace(trim(lower(nfc_normalize(word))), '^[\pP[:punct:]]+|[\pP[:punct:]]+$', '', 'g') AS word FROM stop_words)
SELECT word, count(*) AS count FROM w WHERE word <> '' AND word NOT IN (SELECT word FROM s) GROUP BY word
