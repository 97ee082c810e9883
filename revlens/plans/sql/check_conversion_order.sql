-- Converted leads converted before creation.
SELECT lead_id, lead_created_at, converted_at FROM leads WHERE is_converted AND converted_at < lead_created_at
