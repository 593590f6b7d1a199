-- Per log date: rows with no user and rows whose user has no profile.
SELECT date,
       CAST(sum(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_user,
       CAST(sum(CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL) THEN 1 ELSE 0 END) AS BIGINT) AS unknown_user
FROM visit_actions GROUP BY date
