-- Every opportunities row, ten columns.
SELECT opportunity_id, account_id, opportunity_name, stage_name, is_won, is_closed, close_date, amount, created_at, updated_at FROM opportunities
