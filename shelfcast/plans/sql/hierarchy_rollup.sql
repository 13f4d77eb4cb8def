WITH pairs AS (
  SELECT id, regexp_extract(id, '^(.*)_[^_]+_[^_]+$', 1) AS item_id, day,
         CAST(greatest(coalesce(max(sales), 0), 0) AS INTEGER) AS sales
  FROM sales_train
  WHERE id IS NOT NULL AND day IN (SELECT d FROM calendar_days)
  GROUP BY id, day
), keyed AS (
  SELECT *, substr(id, length(item_id) + 2) AS store_id,
         regexp_extract(item_id, '^(.*)_[^_]*$', 1) AS dept_id
  FROM pairs
), v AS (
  SELECT k.id, k.item_id, k.store_id, split_part(k.store_id, '_', 1) AS state_id, k.dept_id,
         split_part(k.dept_id, '_', 1) AS cat_id, k.day, k.sales, c.* EXCLUDE (d)
  FROM keyed k JOIN calendar_days c ON k.day = c.d
)
SELECT level, state_id, store_id, cat_id, dept_id, item_id, id, date, CAST(units AS BIGINT) AS units FROM (
  SELECT 'total' AS level, NULL::VARCHAR AS state_id, NULL::VARCHAR AS store_id, NULL::VARCHAR AS cat_id, NULL::VARCHAR AS dept_id, NULL::VARCHAR AS item_id, NULL::VARCHAR AS id, date, sum(sales) AS units FROM v GROUP BY date
  UNION ALL SELECT 'state', state_id, NULL, NULL, NULL, NULL, NULL, date, sum(sales) FROM v GROUP BY state_id, date
  UNION ALL SELECT 'store', NULL, store_id, NULL, NULL, NULL, NULL, date, sum(sales) FROM v GROUP BY store_id, date
  UNION ALL SELECT 'cat', NULL, NULL, cat_id, NULL, NULL, NULL, date, sum(sales) FROM v GROUP BY cat_id, date
  UNION ALL SELECT 'dept', NULL, NULL, NULL, dept_id, NULL, NULL, date, sum(sales) FROM v GROUP BY dept_id, date
  UNION ALL SELECT 'state_cat', state_id, NULL, cat_id, NULL, NULL, NULL, date, sum(sales) FROM v GROUP BY state_id, cat_id, date
  UNION ALL SELECT 'state_dept', state_id, NULL, NULL, dept_id, NULL, NULL, date, sum(sales) FROM v GROUP BY state_id, dept_id, date
  UNION ALL SELECT 'store_cat', NULL, store_id, cat_id, NULL, NULL, NULL, date, sum(sales) FROM v GROUP BY store_id, cat_id, date
  UNION ALL SELECT 'store_dept', NULL, store_id, NULL, dept_id, NULL, NULL, date, sum(sales) FROM v GROUP BY store_id, dept_id, date
  UNION ALL SELECT 'item', NULL, NULL, NULL, NULL, item_id, NULL, date, sum(sales) FROM v GROUP BY item_id, date
  UNION ALL SELECT 'item_state', state_id, NULL, NULL, NULL, item_id, NULL, date, sum(sales) FROM v GROUP BY item_id, state_id, date
  UNION ALL SELECT 'series', NULL, NULL, NULL, NULL, NULL, id, date, sum(sales) FROM v GROUP BY id, date
) t
