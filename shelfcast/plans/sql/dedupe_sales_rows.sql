SELECT DISTINCT * FROM sales_train
