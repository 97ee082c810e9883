-- Ten connectors with most distinct recipe runs.
SELECT CAST(row_number() OVER (ORDER BY runs DESC, connector) AS INTEGER) AS rank, connector, runs FROM (SELECT connector, count(DISTINCT event_id) AS runs FROM user_activity WHERE action = 'recipe_run' AND connector IS NOT NULL GROUP BY connector) ORDER BY runs DESC, connector LIMIT 10
