-- 12 x ARR and contracts per month and size segment.
SELECT arr_month, CASE WHEN employee_count IS NULL THEN 'Unknown' WHEN employee_count < 500 THEN 'SMB' WHEN employee_count < 5000 THEN 'Mid-Market' ELSE 'Enterprise' END AS segment, CAST(12 * sum(arr_usd) AS DECIMAL(28,6)) AS arr, count(DISTINCT contract_id) AS contracts FROM (SELECT cm.contract_id, cm.arr_month, cm.account_id, d.account_name, d.account_type, d.industry, cm.contract_name, cm.contract_status, cm.start_date, cm.end_date, cm.monthly_arr AS arr_usd, cm.total_contract_value, cm.arr_month = date_trunc('month', cm.start_date)::DATE AS is_new_arr, cm.arr_month = (date_trunc('month', cm.end_date) - INTERVAL 1 MONTH)::DATE AS is_churning_arr, d.employee_count FROM (SELECT contract_id, m::DATE AS arr_month, account_id, contract_name, contract_status, start_date, end_date, total_contract_value, CAST(CASE WHEN total_contract_value IS NULL THEN NULL WHEN (12*(year(end_date)-year(start_date)) + month(end_date)-month(start_date)) = 0 THEN 0 ELSE round(total_contract_value::DECIMAL(38,10) / (12*(year(end_date)-year(start_date)) + month(end_date)-month(start_date)), 6) END AS DECIMAL(18,6)) AS monthly_arr FROM contracts, generate_series(DATE '2020-01-01', DATE '2025-03-01', INTERVAL 1 MONTH) AS g(m) WHERE is_deleted IS NOT DISTINCT FROM false AND contract_status IN ('Activated', 'Signed') AND start_date IS NOT NULL AND end_date IS NOT NULL AND m >= date_trunc('month', start_date) AND m < date_trunc('month', end_date)) cm LEFT JOIN (SELECT account_id, account_name, account_type, industry, employee_count, billing_country, billing_state, annual_revenue_usd, owner_id, created_at, updated_at FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST, account_name DESC NULLS LAST, account_type DESC NULLS LAST, industry DESC NULLS LAST, employee_count DESC NULLS LAST, billing_country DESC NULLS LAST, billing_state DESC NULLS LAST, annual_revenue_usd DESC NULLS LAST, owner_id DESC NULLS LAST, created_at DESC NULLS LAST, is_deleted DESC NULLS LAST) AS rn FROM accounts) WHERE rn = 1) WHERE is_deleted IS NOT DISTINCT FROM false) d ON cm.account_id = d.account_id) GROUP BY 1, 2
