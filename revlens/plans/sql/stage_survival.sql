-- Share of stints in a stage that outlast a number of days; open stints count until 2025-03-31.
WITH changes AS (
  SELECT DISTINCT opportunity_id, stage_name, entered_at FROM stage_history
  WHERE stage_name IS NOT NULL AND entered_at <= DATE '2025-03-31'
), stints AS (
  SELECT stage_name, entered_at, lead(entered_at) OVER (
    PARTITION BY opportunity_id
    ORDER BY entered_at, stage_name IN ('Closed Won', 'Closed Lost'), stage_name) AS left_at
  FROM changes
), lengths AS (
  SELECT stage_name, date_diff('day', entered_at, coalesce(left_at, DATE '2025-03-31'))::INT AS days, left_at IS NOT NULL AS ended
  FROM stints WHERE stage_name NOT IN ('Closed Won', 'Closed Lost')
), points AS (
  SELECT stage_name, days, count(*) AS ended FROM lengths WHERE ended GROUP BY ALL
), risks AS (
  SELECT p.stage_name, p.days, count(*) AS at_risk, any_value(p.ended) AS ended
  FROM points p JOIN lengths l ON l.stage_name = p.stage_name AND l.days >= p.days GROUP BY ALL
)
SELECT a.stage_name, a.days, any_value(a.at_risk) AS at_risk, any_value(a.ended) AS ended,
       product(1 - b.ended::DOUBLE / b.at_risk) AS survival
FROM risks a JOIN risks b ON b.stage_name = a.stage_name AND b.days <= a.days
GROUP BY a.stage_name, a.days
