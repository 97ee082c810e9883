-- Calendar range join of qualifying contracts to the month spine.
SELECT contract_id, m::DATE AS arr_month, account_id, contract_name, contract_status, start_date, end_date, total_contract_value, CAST(CASE WHEN total_contract_value IS NULL THEN NULL WHEN (12*(year(end_date)-year(start_date)) + month(end_date)-month(start_date)) = 0 THEN 0 ELSE round(total_contract_value::DECIMAL(38,10) / (12*(year(end_date)-year(start_date)) + month(end_date)-month(start_date)), 6) END AS DECIMAL(18,6)) AS monthly_arr FROM contracts, generate_series(DATE '2020-01-01', DATE '2025-03-01', INTERVAL 1 MONTH) AS g(m) WHERE is_deleted IS NOT DISTINCT FROM false AND contract_status IN ('Activated', 'Signed') AND start_date IS NOT NULL AND end_date IS NOT NULL AND m >= date_trunc('month', start_date) AND m < date_trunc('month', end_date)
