-- Searches per normalised keyword (NFC, lower case, spacing collapsed).
WITH k AS (SELECT trim(regexp_replace(lower(nfc_normalize(search_keyword)), '\s+', ' ', 'g')) AS keyword FROM visit_actions)
SELECT keyword, count(*) AS searches FROM k WHERE keyword IS NOT NULL AND keyword NOT IN ('', 'null') GROUP BY keyword
