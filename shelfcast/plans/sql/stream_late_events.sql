WITH ev AS (SELECT DISTINCT ON (event_id) * FROM sales_feed ORDER BY event_id)
SELECT event_id, id, day, op, event_ts, ingest_ts, (epoch_us(ingest_ts) - epoch_us(event_ts)) / 3600000000.0 AS delay_hours
FROM ev WHERE (epoch_us(ingest_ts) - epoch_us(event_ts)) / 3600000000.0 > 24
