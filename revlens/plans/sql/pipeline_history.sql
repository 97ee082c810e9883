-- Open deals and their amount per stage at every month end through March 2025.
WITH deals AS (
  SELECT opportunity_id, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY updated_at DESC NULLS LAST, account_id DESC NULLS LAST,
      opportunity_name DESC NULLS LAST, opportunity_type DESC NULLS LAST, stage_name DESC NULLS LAST, is_won DESC NULLS LAST,
      is_closed DESC NULLS LAST, close_date DESC NULLS LAST, amount DESC NULLS LAST, created_at DESC NULLS LAST,
      is_deleted DESC NULLS LAST) AS rn
    FROM opportunities) WHERE rn = 1 AND is_deleted IS NOT DISTINCT FROM false
), h AS (
  SELECT DISTINCT opportunity_id, stage_name, entered_at FROM stage_history
  WHERE stage_name IS NOT NULL AND opportunity_id IN (SELECT opportunity_id FROM deals)
), ends AS (
  SELECT last_day(m::DATE) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', (SELECT min(entered_at) FROM h)), DATE '2025-03-01',
                                      INTERVAL 1 MONTH)) AS m)
), at_end AS (
  SELECT month_end, opportunity_id, stage_name
  FROM ends JOIN h ON entered_at <= month_end
  QUALIFY row_number() OVER (PARTITION BY month_end, opportunity_id ORDER BY entered_at DESC, stage_name DESC) = 1
)
SELECT month_end, stage_name, count(*) AS deals, CAST(sum(coalesce(amount, 0)) AS DECIMAL(28,2)) AS amount
FROM at_end JOIN deals USING (opportunity_id)
WHERE stage_name NOT IN ('Closed Won', 'Closed Lost')
GROUP BY ALL
