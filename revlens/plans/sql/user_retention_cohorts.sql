-- Users of each month's cohort (by first event) active in that and every later month.
WITH e AS (
  SELECT DISTINCT user_id, date_trunc('month', ts)::DATE AS month FROM user_activity WHERE user_id IS NOT NULL
), u AS (
  SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM e
), sizes AS (
  SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM u GROUP BY 1
), months AS (
  SELECT unnest(generate_series((SELECT min(month) FROM e), (SELECT max(month) FROM e), INTERVAL 1 MONTH))::DATE AS month
)
SELECT s.cohort_month, m.month, s.cohort_users, count(u.user_id) AS active_users,
       count(u.user_id)::DOUBLE / s.cohort_users AS retention
FROM sizes s JOIN months m ON m.month >= s.cohort_month
LEFT JOIN u ON u.cohort_month = s.cohort_month AND u.month = m.month
GROUP BY 1, 2, 3
