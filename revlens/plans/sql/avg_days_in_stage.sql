-- Mean days per open stage.
WITH r AS (SELECT DISTINCT opportunity_id, stage_name, entered_at FROM stage_history WHERE stage_name IS NOT NULL), d AS (SELECT stage_name, coalesce(lead(entered_at) OVER (PARTITION BY opportunity_id ORDER BY entered_at, stage_name), DATE '2025-03-31') - entered_at AS days FROM r) SELECT stage_name, avg(days)::DOUBLE AS avg_days, count(*) AS stints FROM d WHERE stage_name NOT IN ('Closed Won', 'Closed Lost') GROUP BY stage_name
