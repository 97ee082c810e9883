-- Open deals per close quarter, each amount weighted by the win rate of the deal's stage.
WITH deals AS (
  SELECT *, CASE WHEN is_won THEN 'Won' WHEN is_closed AND is_won = false THEN 'Lost' ELSE 'Open' END AS outcome FROM (
    SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY updated_at DESC NULLS LAST, account_id DESC NULLS LAST,
      opportunity_name DESC NULLS LAST, opportunity_type DESC NULLS LAST, stage_name DESC NULLS LAST, is_won DESC NULLS LAST,
      is_closed DESC NULLS LAST, close_date DESC NULLS LAST, amount DESC NULLS LAST, created_at DESC NULLS LAST,
      is_deleted DESC NULLS LAST) AS rn
    FROM opportunities) WHERE rn = 1 AND is_deleted IS NOT DISTINCT FROM false
), rates AS (
  SELECT h.stage_name, count(DISTINCT CASE WHEN outcome = 'Won' THEN opportunity_id END)::DOUBLE
                       / count(DISTINCT opportunity_id) AS win_rate
  FROM stage_history h JOIN deals d USING (opportunity_id)
  WHERE h.stage_name IS NOT NULL AND outcome <> 'Open' GROUP BY 1
)
SELECT date_trunc('quarter', close_date)::DATE AS quarter, count(*) AS deals,
       count(*) FILTER (win_rate IS NULL) AS unrated_deals,
       CAST(sum(coalesce(amount, 0)) AS DECIMAL(28,2)) AS open_amount,
       sum(coalesce(amount::DOUBLE * win_rate, 0)) AS expected_amount
FROM deals d LEFT JOIN rates r ON r.stage_name = d.stage_name
WHERE outcome = 'Open' AND close_date IS NOT NULL GROUP BY 1
