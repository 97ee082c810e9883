-- The wide account table without its refresh time.
SELECT * EXCLUDE (opp_is_closed) FROM (SELECT a.account_id AS accountid, a.account_name, a.account_type, a.industry, a.annual_revenue_usd AS annual_revenue, a.created_at AS account_created_date, l.lead_id AS leadid, l.is_converted AS account_to_lead_conversion, l.lead_source, l.lead_type AS opportunity_from_lead_type, l.lead_created_at AS lead_created_date, l.converted_at AS converted_date, l.converted_opportunity_id AS convertedopportunityid, o.opportunity_id AS opportunityid, o.opportunity_name, o.opportunity_type AS opportunity_from_account_type, o.stage_name, o.is_won, o.close_date, o.amount AS arr, o.created_at AS opp_created_date, o.is_closed AS opp_is_closed, c.contract_id AS contractid, c.contract_name, c.contract_status, c.start_date AS contract_start_date, c.end_date AS contract_end_date, c.total_contract_value FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST, account_name DESC NULLS LAST, account_type DESC NULLS LAST, industry DESC NULLS LAST, employee_count DESC NULLS LAST, billing_country DESC NULLS LAST, billing_state DESC NULLS LAST, annual_revenue_usd DESC NULLS LAST, owner_id DESC NULLS LAST, created_at DESC NULLS LAST, is_deleted DESC NULLS LAST) AS rn FROM accounts) WHERE rn = 1) a LEFT JOIN (SELECT * FROM (SELECT DISTINCT * FROM leads) WHERE is_deleted IS NOT DISTINCT FROM false AND is_converted) l ON l.account_id = a.account_id LEFT JOIN (SELECT * FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY updated_at DESC NULLS LAST, account_id DESC NULLS LAST, opportunity_name DESC NULLS LAST, opportunity_type DESC NULLS LAST, stage_name DESC NULLS LAST, is_won DESC NULLS LAST, is_closed DESC NULLS LAST, close_date DESC NULLS LAST, amount DESC NULLS LAST, created_at DESC NULLS LAST, is_deleted DESC NULLS LAST) AS rn FROM opportunities) WHERE rn = 1) WHERE is_deleted IS NOT DISTINCT FROM false) o ON o.account_id = a.account_id LEFT JOIN (SELECT * FROM contracts WHERE is_deleted IS NOT DISTINCT FROM false) c ON c.account_id = a.account_id WHERE a.is_deleted IS NOT DISTINCT FROM false)
