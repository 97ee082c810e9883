-- Open deals idle more than 14 days on 2025-03-31.
SELECT opportunity_id, account_id, account_name, stage_name, arr_usd, updated_at, CAST(DATE '2025-03-31' - updated_at AS INTEGER) AS days_idle FROM (SELECT o.opportunity_id, o.account_id, d.account_name, d.account_type AS opportunity_from_account_type, d.industry, l.lead_id, l.lead_source, l.lead_type AS opportunity_from_lead_type, o.opportunity_name, o.stage_name, o.is_won, o.is_closed, o.close_date, o.created_at AS opportunity_created_at, o.amount AS arr_usd, CAST(o.close_date - o.created_at AS INTEGER) AS days_to_close, CASE WHEN o.is_won THEN 'Won' WHEN o.is_closed AND o.is_won = false THEN 'Lost' ELSE 'Open' END AS opportunity_status, o.updated_at FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY updated_at DESC NULLS LAST, account_id DESC NULLS LAST, opportunity_name DESC NULLS LAST, opportunity_type DESC NULLS LAST, stage_name DESC NULLS LAST, is_won DESC NULLS LAST, is_closed DESC NULLS LAST, close_date DESC NULLS LAST, amount DESC NULLS LAST, created_at DESC NULLS LAST, is_deleted DESC NULLS LAST) AS rn FROM opportunities) WHERE rn = 1) o LEFT JOIN (SELECT account_id, account_name, account_type, industry, employee_count, billing_country, billing_state, annual_revenue_usd, owner_id, created_at, updated_at FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST, account_name DESC NULLS LAST, account_type DESC NULLS LAST, industry DESC NULLS LAST, employee_count DESC NULLS LAST, billing_country DESC NULLS LAST, billing_state DESC NULLS LAST, annual_revenue_usd DESC NULLS LAST, owner_id DESC NULLS LAST, created_at DESC NULLS LAST, is_deleted DESC NULLS LAST) AS rn FROM accounts) WHERE rn = 1) WHERE is_deleted IS NOT DISTINCT FROM false) d ON o.account_id = d.account_id LEFT JOIN (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY converted_opportunity_id ORDER BY converted_at ASC NULLS LAST, lead_id) AS rn FROM leads WHERE is_converted AND converted_opportunity_id IS NOT NULL) WHERE rn = 1) l ON l.converted_opportunity_id = o.opportunity_id WHERE o.is_deleted IS NOT DISTINCT FROM false) WHERE opportunity_status = 'Open' AND DATE '2025-03-31' - updated_at > 14
