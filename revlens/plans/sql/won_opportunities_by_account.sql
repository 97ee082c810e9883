-- Live accounts joined to their live won deals.
SELECT d.account_id AS accountid, d.account_name, o.opportunity_id, o.opportunity_name, o.amount AS arr FROM (SELECT account_id, account_name, account_type, industry, employee_count, billing_country, billing_state, annual_revenue_usd, owner_id, created_at, updated_at FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST, account_name DESC NULLS LAST, account_type DESC NULLS LAST, industry DESC NULLS LAST, employee_count DESC NULLS LAST, billing_country DESC NULLS LAST, billing_state DESC NULLS LAST, annual_revenue_usd DESC NULLS LAST, owner_id DESC NULLS LAST, created_at DESC NULLS LAST, is_deleted DESC NULLS LAST) AS rn FROM accounts) WHERE rn = 1) WHERE is_deleted IS NOT DISTINCT FROM false) d JOIN (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY updated_at DESC NULLS LAST, account_id DESC NULLS LAST, opportunity_name DESC NULLS LAST, opportunity_type DESC NULLS LAST, stage_name DESC NULLS LAST, is_won DESC NULLS LAST, is_closed DESC NULLS LAST, close_date DESC NULLS LAST, amount DESC NULLS LAST, created_at DESC NULLS LAST, is_deleted DESC NULLS LAST) AS rn FROM opportunities) WHERE rn = 1) o ON o.account_id = d.account_id WHERE o.is_deleted IS NOT DISTINCT FROM false AND o.is_won IS NOT DISTINCT FROM true
