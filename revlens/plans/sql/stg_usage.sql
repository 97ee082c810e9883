-- Every usage row, nine columns.
SELECT workspace_id, account_id, snapshot_date, active_recipes, total_recipes, active_connections, total_connections, recipe_runs, updated_at FROM platform_usage
