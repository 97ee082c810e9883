-- Mean score and responses per creation month.
SELECT date_trunc('month', created_at)::DATE AS month, count(csat_score) AS responses, avg(csat_score)::DOUBLE AS avg_csat FROM (SELECT * EXCLUDE (rn), CAST(date_diff('minute', created_at, first_response_at) AS BIGINT) AS first_response_minutes, CAST(date_diff('hour', created_at, resolved_at) AS BIGINT) AS resolution_hours, coalesce(status = 'Resolved', false) AS is_resolved FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST, account_id DESC NULLS LAST, subject DESC NULLS LAST, category DESC NULLS LAST, priority DESC NULLS LAST, status DESC NULLS LAST, created_at DESC NULLS LAST, first_response_at DESC NULLS LAST, resolved_at DESC NULLS LAST, csat_score DESC NULLS LAST) AS rn FROM support_tickets) WHERE rn = 1) WHERE csat_score IS NOT NULL GROUP BY 1
