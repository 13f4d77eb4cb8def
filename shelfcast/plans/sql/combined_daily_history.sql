SELECT DISTINCT * FROM (
  SELECT * FROM sales_train
  UNION ALL
  SELECT id, item_id, dept_id, cat_id, store_id, state_id, day, CAST(sales AS INTEGER) AS sales
  FROM (UNPIVOT sales_wide ON COLUMNS('^d_[0-9]+$') INTO NAME day VALUE sales) WHERE sales IS NOT NULL
) WHERE id IS NOT NULL
