SELECT * FROM sales_train WHERE store_id = 'WI_1'
