SELECT day, count(*) AS n_rows, count(DISTINCT id) AS n_series FROM sales_train
WHERE day NOT IN (SELECT d FROM calendar_days) GROUP BY day
