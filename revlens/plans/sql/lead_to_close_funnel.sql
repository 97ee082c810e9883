-- Lead funnel per lead source.
WITH l AS (SELECT DISTINCT * FROM leads), o AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY updated_at DESC NULLS LAST, account_id DESC NULLS LAST, opportunity_name DESC NULLS LAST, opportunity_type DESC NULLS LAST, stage_name DESC NULLS LAST, is_won DESC NULLS LAST, is_closed DESC NULLS LAST, close_date DESC NULLS LAST, amount DESC NULLS LAST, created_at DESC NULLS LAST, is_deleted DESC NULLS LAST) AS rn FROM opportunities) WHERE rn = 1) SELECT lead_source, count(*) AS leads, count(*) FILTER (WHERE is_converted) AS converted, count(*) FILTER (WHERE is_converted AND o.opportunity_id IS NOT NULL) AS with_opportunity, count(*) FILTER (WHERE is_converted AND o.is_won) AS won, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE is_converted))::DOUBLE / count(*) END AS conversion_rate, CASE WHEN count(*) FILTER (WHERE is_converted) > 0 THEN (count(*) FILTER (WHERE is_converted AND o.opportunity_id IS NOT NULL))::DOUBLE / count(*) FILTER (WHERE is_converted) END AS opportunity_rate, CASE WHEN count(*) FILTER (WHERE is_converted AND o.opportunity_id IS NOT NULL) > 0 THEN (count(*) FILTER (WHERE is_converted AND o.is_won))::DOUBLE / count(*) FILTER (WHERE is_converted AND o.opportunity_id IS NOT NULL) END AS win_rate FROM l LEFT JOIN o ON o.opportunity_id = l.converted_opportunity_id GROUP BY lead_source
