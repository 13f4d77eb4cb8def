WITH ev AS (SELECT DISTINCT ON (event_id) * FROM sales_feed ORDER BY event_id)
SELECT * FROM ev
