-- Users with two or more profile rows: rows and distinct versions.
WITH v AS (SELECT user_id, username, name, age, professional, city, sex, count(*) AS n FROM user_profiles
           GROUP BY ALL)
SELECT user_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions FROM v GROUP BY user_id HAVING sum(n) >= 2
