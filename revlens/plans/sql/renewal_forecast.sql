-- Contract value ending per month and the share renewed by a later contract of the same account.
WITH c AS (
  SELECT contract_id, account_id, start_date, end_date, coalesce(total_contract_value, 0) AS v
  FROM contracts
  WHERE NOT is_deleted AND contract_status IN ('Activated', 'Signed', 'Expired')
    AND date_trunc('month', end_date) > date_trunc('month', start_date)
), r AS (
  SELECT *, EXISTS (SELECT 1 FROM c l WHERE l.account_id = c.account_id AND l.start_date > c.start_date
                    AND l.end_date > c.end_date) AS renewed
  FROM c
)
SELECT (date_trunc('month', end_date) - INTERVAL 1 MONTH)::DATE AS month,
       count(*) AS ending_contracts,
       count(*) FILTER (renewed) AS renewed_contracts,
       CAST(sum(v) AS DECIMAL(28,2)) AS ending_value,
       CAST(coalesce(sum(v) FILTER (renewed), 0) AS DECIMAL(28,2)) AS renewed_value,
       CAST(coalesce(sum(v) FILTER (renewed), 0) AS DOUBLE) / nullif(CAST(sum(v) AS DOUBLE), 0) AS renewal_rate
FROM r GROUP BY 1
