-- Sessions per band of actions per session, with their share.
WITH s AS (SELECT session_id, count(*) AS steps FROM visit_actions GROUP BY 1),
b AS (SELECT CASE WHEN steps <= 3 THEN '1-3' WHEN steps <= 6 THEN '4-6' WHEN steps <= 9 THEN '7-9'
                  WHEN steps <= 30 THEN '10-30' WHEN steps <= 60 THEN '31-60' ELSE '61+' END AS band FROM s),
labels AS (SELECT * FROM (VALUES ('1-3'), ('4-6'), ('7-9'), ('10-30'), ('31-60'), ('61+')) t(band)),
c AS (SELECT band, count(*) AS n FROM b GROUP BY band)
SELECT l.band, CAST(coalesce(c.n, 0) AS BIGINT) AS sessions,
       coalesce(c.n, 0) / (SELECT count(*) FROM s) AS share
FROM labels l LEFT JOIN c ON l.band = c.band
