SELECT id, day, count(*) AS n_rows, count(DISTINCT sales) AS n_values, min(sales) AS min_sales, max(sales) AS max_sales
FROM sales_train WHERE id IS NOT NULL GROUP BY id, day HAVING count(DISTINCT sales) >= 2
