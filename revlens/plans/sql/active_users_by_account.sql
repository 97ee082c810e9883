-- Distinct users per account and month, in the last three months and to date.
WITH latest AS (
  SELECT * FROM platform_usage
  QUALIFY row_number() OVER (PARTITION BY workspace_id, snapshot_date ORDER BY updated_at DESC NULLS LAST,
    account_id DESC NULLS LAST) = 1
), owner AS (
  SELECT workspace_id, arg_max(account_id, snapshot_date) AS account_id FROM latest WHERE account_id IS NOT NULL GROUP BY 1
), used AS (
  SELECT DISTINCT o.account_id, e.user_id, date_trunc('month', e.ts)::DATE AS month
  FROM user_activity e LEFT JOIN owner o USING (workspace_id) WHERE e.user_id IS NOT NULL
), spans AS (
  SELECT account_id, unnest(generate_series(min(month)::TIMESTAMP, (SELECT max(month) FROM used)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month
  FROM used GROUP BY 1
)
SELECT s.account_id, s.month,
  count(DISTINCT u.user_id) FILTER (u.month = s.month) AS active_users,
  count(DISTINCT u.user_id) FILTER (u.month > s.month - INTERVAL 3 MONTH) AS active_users_3m,
  count(DISTINCT u.user_id) AS active_users_to_date
FROM spans s JOIN used u ON u.account_id IS NOT DISTINCT FROM s.account_id AND u.month <= s.month
GROUP BY 1, 2
