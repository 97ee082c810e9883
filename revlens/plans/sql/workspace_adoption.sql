-- Monthly adoption ratios, runs and runs growth per workspace.
WITH p AS (SELECT workspace_id, date_trunc('month', snapshot_date)::DATE AS month, count(*) AS snapshots, avg(CASE WHEN total_recipes > 0 THEN active_recipes::DOUBLE / total_recipes END) AS recipe_adoption, avg(CASE WHEN total_connections > 0 THEN active_connections::DOUBLE / total_connections END) AS connection_adoption, coalesce(sum(recipe_runs), 0)::BIGINT AS runs FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, snapshot_date ORDER BY updated_at DESC NULLS LAST, account_id DESC NULLS LAST, active_recipes DESC NULLS LAST, total_recipes DESC NULLS LAST, active_connections DESC NULLS LAST, total_connections DESC NULLS LAST, recipe_runs DESC NULLS LAST) AS rn FROM platform_usage) WHERE rn = 1) GROUP BY 1, 2) SELECT a.workspace_id, a.month, a.snapshots, a.recipe_adoption, a.connection_adoption, a.runs, CASE WHEN b.runs <> 0 THEN (a.runs - b.runs)::DOUBLE / b.runs END AS runs_growth FROM p a LEFT JOIN p b ON b.workspace_id = a.workspace_id AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
