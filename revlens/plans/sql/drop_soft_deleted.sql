-- Live opportunity rows under the wide table's names.
SELECT opportunity_id AS opportunityid, account_id AS accountid, opportunity_name, opportunity_type AS opportunity_from_account_type, stage_name, is_won, is_closed, close_date, amount AS arr, created_at AS opp_created_date, updated_at FROM opportunities WHERE is_deleted IS NOT DISTINCT FROM false
