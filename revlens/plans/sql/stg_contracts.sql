-- Every contracts row, ten columns.
SELECT contract_id, account_id, opportunity_id, contract_name, contract_status, start_date, end_date, total_contract_value, created_at, updated_at FROM contracts
