WITH e AS (SELECT *, CASE WHEN event_name_1 IS NOT NULL OR event_name_2 IS NOT NULL THEN date END AS ed FROM calendar_days)
SELECT d, date,
  CAST(min(ed) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) - date AS INTEGER) AS days_to_next_event,
  CAST(date - max(ed) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS days_since_last_event
FROM e
