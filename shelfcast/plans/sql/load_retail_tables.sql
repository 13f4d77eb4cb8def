SELECT 'calendar' AS table_name, count(*) AS n_rows, count(event_name_1) AS n_values FROM calendar_days
UNION ALL SELECT 'sales', count(*), count(sales) FROM sales_train
UNION ALL SELECT 'prices', count(*), count(sell_price) FROM sell_prices
