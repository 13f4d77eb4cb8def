SELECT id, item_id, dept_id, cat_id, upper(trim(regexp_replace(store_id, '^\s+|\s+$', '', 'g'))) AS store_id,
       split_part(upper(trim(regexp_replace(store_id, '^\s+|\s+$', '', 'g'))), '_', 1) AS state_id, day, sales
FROM sales_train
