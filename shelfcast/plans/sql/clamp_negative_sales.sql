SELECT id, item_id, dept_id, cat_id, store_id, state_id, day,
       CAST(CASE WHEN sales < 0 OR sales IS NULL THEN 0 ELSE sales END AS INTEGER) AS sales
FROM sales_train
