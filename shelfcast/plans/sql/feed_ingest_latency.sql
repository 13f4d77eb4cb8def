WITH ev AS (SELECT DISTINCT ON (event_id) * FROM sales_feed ORDER BY event_id)
SELECT source, CAST(timezone('UTC', ingest_ts) AS DATE) AS ingest_date, count(*) AS n_events,
       count(*) FILTER (WHERE (epoch_us(ingest_ts) - epoch_us(event_ts)) / 3600000000.0 > 24) AS n_late,
       avg((epoch_us(ingest_ts) - epoch_us(event_ts)) / 3600000000.0) AS mean_delay_hours,
       max((epoch_us(ingest_ts) - epoch_us(event_ts)) / 3600000000.0) AS max_delay_hours
FROM ev GROUP BY 1, 2
