-- Runs per month and growth on the previous calendar month.
WITH m AS (SELECT date_trunc('month', snapshot_date)::DATE AS month, coalesce(sum(recipe_runs), 0)::BIGINT AS runs FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, snapshot_date ORDER BY updated_at DESC NULLS LAST, account_id DESC NULLS LAST, active_recipes DESC NULLS LAST, total_recipes DESC NULLS LAST, active_connections DESC NULLS LAST, total_connections DESC NULLS LAST, recipe_runs DESC NULLS LAST) AS rn FROM platform_usage) WHERE rn = 1) GROUP BY 1) SELECT a.month, a.runs, CASE WHEN b.runs <> 0 THEN (a.runs - b.runs)::DOUBLE / b.runs END AS growth FROM m a LEFT JOIN m b ON b.month = (a.month - INTERVAL 1 MONTH)::DATE
