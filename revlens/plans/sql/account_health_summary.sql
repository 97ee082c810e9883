-- Per live account: current ARR, open pipeline, workspaces, recent runs and open tickets.
SELECT d.account_id, d.account_name, CAST(coalesce((SELECT 12 * sum(arr_usd) FROM (SELECT * EXCLUDE (employee_count) FROM (SELECT cm.contract_id, cm.arr_month, cm.account_id, d.account_name, d.account_type, d.industry, cm.contract_name, cm.contract_status, cm.start_date, cm.end_date, cm.monthly_arr AS arr_usd, cm.total_contract_value, cm.arr_month = date_trunc('month', cm.start_date)::DATE AS is_new_arr, cm.arr_month = (date_trunc('month', cm.end_date) - INTERVAL 1 MONTH)::DATE AS is_churning_arr, d.employee_count FROM (SELECT contract_id, m::DATE AS arr_month, account_id, contract_name, contract_status, start_date, end_date, total_contract_value, CAST(CASE WHEN total_contract_value IS NULL THEN NULL WHEN (12*(year(end_date)-year(start_date)) + month(end_date)-month(start_date)) = 0 THEN 0 ELSE round(total_contract_value::DECIMAL(38,10) / (12*(year(end_date)-year(start_date)) + month(end_date)-month(start_date)), 6) END AS DECIMAL(18,6)) AS monthly_arr FROM contracts, generate_series(DATE '2020-01-01', DATE '2025-03-01', INTERVAL 1 MONTH) AS g(m) WHERE is_deleted IS NOT DISTINCT FROM false AND contract_status IN ('Activated', 'Signed') AND start_date IS NOT NULL AND end_date IS NOT NULL AND m >= date_trunc('month', start_date) AND m < date_trunc('month', end_date)) cm LEFT JOIN (SELECT account_id, account_name, account_type, industry, employee_count, billing_country, billing_state, annual_revenue_usd, owner_id, created_at, updated_at FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST, account_name DESC NULLS LAST, account_type DESC NULLS LAST, industry DESC NULLS LAST, employee_count DESC NULLS LAST, billing_country DESC NULLS LAST, billing_state DESC NULLS LAST, annual_revenue_usd DESC NULLS LAST, owner_id DESC NULLS LAST, created_at DESC NULLS LAST, is_deleted DESC NULLS LAST) AS rn FROM accounts) WHERE rn = 1) WHERE is_deleted IS NOT DISTINCT FROM false) d ON cm.account_id = d.account_id)) f WHERE f.account_id = d.account_id AND f.arr_month = DATE '2025-03-01'), 0) AS DECIMAL(28,6)) AS current_arr, CAST(coalesce((SELECT sum(arr_usd) FROM (SELECT o.opportunity_id, o.account_id, d.account_name, d.account_type AS opportunity_from_account_type, d.industry, l.lead_id, l.lead_source, l.lead_type AS opportunity_from_lead_type, o.opportunity_name, o.stage_name, o.is_won, o.is_closed, o.close_date, o.created_at AS opportunity_created_at, o.amount AS arr_usd, CAST(o.close_date - o.created_at AS INTEGER) AS days_to_close, CASE WHEN o.is_won THEN 'Won' WHEN o.is_closed AND o.is_won = false THEN 'Lost' ELSE 'Open' END AS opportunity_status, o.updated_at FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY updated_at DESC NULLS LAST, account_id DESC NULLS LAST, opportunity_name DESC NULLS LAST, opportunity_type DESC NULLS LAST, stage_name DESC NULLS LAST, is_won DESC NULLS LAST, is_closed DESC NULLS LAST, close_date DESC NULLS LAST, amount DESC NULLS LAST, created_at DESC NULLS LAST, is_deleted DESC NULLS LAST) AS rn FROM opportunities) WHERE rn = 1) o LEFT JOIN (SELECT account_id, account_name, account_type, industry, employee_count, billing_country, billing_state, annual_revenue_usd, owner_id, created_at, updated_at FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST, account_name DESC NULLS LAST, account_type DESC NULLS LAST, industry DESC NULLS LAST, employee_count DESC NULLS LAST, billing_country DESC NULLS LAST, billing_state DESC NULLS LAST, annual_revenue_usd DESC NULLS LAST, owner_id DESC NULLS LAST, created_at DESC NULLS LAST, is_deleted DESC NULLS LAST) AS rn FROM accounts) WHERE rn = 1) WHERE is_deleted IS NOT DISTINCT FROM false) d ON o.account_id = d.account_id LEFT JOIN (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY converted_opportunity_id ORDER BY converted_at ASC NULLS LAST, lead_id) AS rn FROM leads WHERE is_converted AND converted_opportunity_id IS NOT NULL) WHERE rn = 1) l ON l.converted_opportunity_id = o.opportunity_id WHERE o.is_deleted IS NOT DISTINCT FROM false) o WHERE o.account_id = d.account_id AND o.opportunity_status = 'Open'), 0) AS DECIMAL(28,2)) AS open_pipeline, (SELECT count(DISTINCT workspace_id) FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, snapshot_date ORDER BY updated_at DESC NULLS LAST, account_id DESC NULLS LAST, active_recipes DESC NULLS LAST, total_recipes DESC NULLS LAST, active_connections DESC NULLS LAST, total_connections DESC NULLS LAST, recipe_runs DESC NULLS LAST) AS rn FROM platform_usage) WHERE rn = 1) u WHERE u.account_id = d.account_id) AS workspaces, CAST(coalesce((SELECT sum(recipe_runs) FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, snapshot_date ORDER BY updated_at DESC NULLS LAST, account_id DESC NULLS LAST, active_recipes DESC NULLS LAST, total_recipes DESC NULLS LAST, active_connections DESC NULLS LAST, total_connections DESC NULLS LAST, recipe_runs DESC NULLS LAST) AS rn FROM platform_usage) WHERE rn = 1) u WHERE u.account_id = d.account_id AND u.snapshot_date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31'), 0) AS BIGINT) AS runs_90d, (SELECT count(*) FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST, account_id DESC NULLS LAST, subject DESC NULLS LAST, category DESC NULLS LAST, priority DESC NULLS LAST, status DESC NULLS LAST, created_at DESC NULLS LAST, first_response_at DESC NULLS LAST, resolved_at DESC NULLS LAST, csat_score DESC NULLS LAST) AS rn FROM support_tickets) WHERE rn = 1) t WHERE t.account_id = d.account_id AND t.status IN ('Open', 'In Progress', 'Pending')) AS open_tickets FROM (SELECT account_id, account_name, account_type, industry, employee_count, billing_country, billing_state, annual_revenue_usd, owner_id, created_at, updated_at FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST, account_name DESC NULLS LAST, account_type DESC NULLS LAST, industry DESC NULLS LAST, employee_count DESC NULLS LAST, billing_country DESC NULLS LAST, billing_state DESC NULLS LAST, annual_revenue_usd DESC NULLS LAST, owner_id DESC NULLS LAST, created_at DESC NULLS LAST, is_deleted DESC NULLS LAST) AS rn FROM accounts) WHERE rn = 1) WHERE is_deleted IS NOT DISTINCT FROM false) d
