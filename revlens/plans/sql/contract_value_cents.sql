-- Dollars to cents and back.
SELECT contract_id, CAST(round(total_contract_value * 100, 0) AS BIGINT) AS value_cents, CAST(CAST(round(total_contract_value * 100, 0) AS BIGINT)::DECIMAL(20,0) / 100 AS DECIMAL(18,2)) AS value_dollars FROM contracts
