-- Opportunities whose account does not exist.
SELECT opportunity_id, account_id FROM opportunities o WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = o.account_id)
