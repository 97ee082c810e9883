-- Every accounts row, eleven columns.
SELECT account_id, account_name, account_type, industry, employee_count, billing_country, billing_state, annual_revenue_usd, owner_id, created_at, updated_at FROM accounts
