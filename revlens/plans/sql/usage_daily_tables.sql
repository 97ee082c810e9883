-- Daily recipe and connection counts per workspace from the latest snapshot of each day.
SELECT workspace_id, snapshot_date AS date, active_recipes, total_recipes, active_connections, total_connections, (updated_at::TIMESTAMP AT TIME ZONE 'UTC') AS updated_at FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, snapshot_date ORDER BY updated_at DESC NULLS LAST, account_id DESC NULLS LAST, active_recipes DESC NULLS LAST, total_recipes DESC NULLS LAST, active_connections DESC NULLS LAST, total_connections DESC NULLS LAST, recipe_runs DESC NULLS LAST) AS rn FROM platform_usage) WHERE rn = 1)
