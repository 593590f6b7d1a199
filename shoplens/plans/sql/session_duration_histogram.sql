-- Sessions per visit-length band, share of sessions with a known length.
WITH t AS (SELECT session_id, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM visit_actions),
s AS (SELECT session_id, CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS d FROM t GROUP BY 1 HAVING max(ts) IS NOT NULL),
b AS (SELECT CASE WHEN d = 0 THEN '0' WHEN d <= 3 THEN '1-3' WHEN d <= 6 THEN '4-6' WHEN d <= 9 THEN '7-9'
                  WHEN d <= 30 THEN '10-30' WHEN d <= 60 THEN '31-60' WHEN d <= 180 THEN '61-180'
                  WHEN d <= 600 THEN '181-600' WHEN d <= 1800 THEN '601-1800' ELSE '1801+' END AS band FROM s),
labels AS (SELECT * FROM (VALUES ('0'), ('1-3'), ('4-6'), ('7-9'), ('10-30'), ('31-60'), ('61-180'), ('181-600'),
                                 ('601-1800'), ('1801+')) t(band)),
c AS (SELECT band, count(*) AS n FROM b GROUP BY band)
SELECT l.band, CAST(coalesce(c.n, 0) AS BIGINT) AS sessions,
       coalesce(c.n, 0) / (SELECT count(*) FROM s) AS share
FROM labels l LEFT JOIN c ON l.band = c.band
