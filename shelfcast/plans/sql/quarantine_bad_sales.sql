SELECT s.*, CASE WHEN s.id IS NULL THEN 'null_id'
  WHEN s.day NOT IN (SELECT d FROM calendar_days) THEN 'unknown_day'
  WHEN s.store_id IS NULL OR s.store_id NOT IN ('CA_1','CA_2','CA_3','CA_4','CA_5','CA_6','CA_7','CA_8','CA_9','CA_10','CA_11','CA_12','TX_1','TX_2','TX_3','TX_4','TX_5','TX_6','TX_7','TX_8','TX_9','TX_10','WI_1','WI_2','WI_3','WI_4','WI_5','WI_6','WI_7','WI_8') OR s.store_id <> substr(s.id, length(s.item_id) + 2) THEN 'bad_store_label'
  WHEN s.sales IS NULL THEN 'null_sales' WHEN s.sales < 0 THEN 'negative_sales' END AS reason
FROM sales_train s
