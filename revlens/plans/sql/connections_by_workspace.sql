-- Latest snapshot connections per workspace.
SELECT workspace_id, snapshot_date, active_connections, total_connections, CASE WHEN total_connections <> 0 THEN active_connections::DOUBLE / total_connections END AS active_ratio FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY snapshot_date DESC) AS r FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, snapshot_date ORDER BY updated_at DESC NULLS LAST, account_id DESC NULLS LAST, active_recipes DESC NULLS LAST, total_recipes DESC NULLS LAST, active_connections DESC NULLS LAST, total_connections DESC NULLS LAST, recipe_runs DESC NULLS LAST) AS rn FROM platform_usage) WHERE rn = 1)) WHERE r = 1
