-- Trailing 1, 7 and 30 day distinct users per day.
WITH ud AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM user_activity WHERE user_id IS NOT NULL), days AS (SELECT g::DATE AS day FROM generate_series((SELECT min(day) FROM ud), (SELECT max(day) FROM ud), INTERVAL 1 DAY) AS t(g)) SELECT d.day, count(DISTINCT CASE WHEN ud.day = d.day THEN ud.user_id END) AS dau, count(DISTINCT CASE WHEN ud.day > d.day - 7 THEN ud.user_id END) AS wau, count(DISTINCT ud.user_id) AS mau FROM days d LEFT JOIN ud ON ud.day <= d.day AND ud.day > d.day - 30 GROUP BY d.day
