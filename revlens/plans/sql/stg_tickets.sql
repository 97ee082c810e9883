-- Every ticket row with boundary-counted timings and the resolved flag.
SELECT ticket_id, account_id, subject, category, priority, status, created_at, first_response_at, resolved_at, csat_score, updated_at, CAST(date_diff('minute', created_at, first_response_at) AS BIGINT) AS first_response_minutes, CAST(date_diff('hour', created_at, resolved_at) AS BIGINT) AS resolution_hours, coalesce(status = 'Resolved', false) AS is_resolved FROM support_tickets
