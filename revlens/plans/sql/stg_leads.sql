-- Every leads row, eight columns.
SELECT lead_id, account_id, is_converted, converted_opportunity_id, lead_source, lead_type, lead_created_at, converted_at FROM leads
