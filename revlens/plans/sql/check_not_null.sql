-- Opportunity rows missing a required account or amount, one row per failing column.
SELECT opportunity_id, updated_at, 'account_id' AS failing_column FROM opportunities WHERE account_id IS NULL UNION ALL SELECT opportunity_id, updated_at, 'amount' FROM opportunities WHERE amount IS NULL
