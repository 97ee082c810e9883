-- Queries, busy seconds and peak concurrency per warehouse and clock hour.
WITH q AS (
  SELECT DISTINCT query_id, warehouse_name, start_time, end_time FROM query_history WHERE end_time > start_time
), h AS (
  SELECT query_id, warehouse_name, hour, greatest(start_time, hour) AS s, least(end_time, hour + INTERVAL 1 HOUR) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', start_time), end_time - INTERVAL 1 MICROSECOND,
                                         INTERVAL 1 HOUR)) AS hour FROM q)
), peaks AS (
  SELECT warehouse_name, hour, max(n) AS peak_queries FROM (
    SELECT a.warehouse_name, a.hour, a.query_id, count(*) AS n
    FROM h a JOIN h b ON a.hour = b.hour AND a.warehouse_name IS NOT DISTINCT FROM b.warehouse_name
                     AND b.s <= a.s AND b.e > a.s
    GROUP BY ALL) GROUP BY ALL
), covered AS (
  SELECT *, max(e) OVER (PARTITION BY warehouse_name, hour ORDER BY s, e, query_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM h
), busy AS (
  SELECT warehouse_name, hour, count(*) AS queries,
         sum(greatest(epoch_us(e) - greatest(epoch_us(s), coalesce(epoch_us(seen), 0)), 0)) / 1e6 AS busy_seconds
  FROM covered GROUP BY ALL
)
SELECT b.warehouse_name, b.hour, b.queries, b.busy_seconds, p.peak_queries
FROM busy b JOIN peaks p ON b.hour = p.hour AND b.warehouse_name IS NOT DISTINCT FROM p.warehouse_name
