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
), wp AS (SELECT store_id, item_id, wm_yr_wk, min(sell_price) AS price FROM sell_prices
        WHERE sell_price > 0 GROUP BY store_id, item_id, wm_yr_wk)
SELECT v.id, v.date, v.sales,
  max(sales) OVER (PARTITION BY id ORDER BY date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING) AS lag_7,
  max(sales) OVER (PARTITION BY id ORDER BY date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 28 DAY PRECEDING) AS lag_28,
  avg(sales) OVER (PARTITION BY id ORDER BY date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mean_28,
  wp.price, v.wday, v.month,
  CAST(CASE WHEN event_name_1 IS NOT NULL OR event_name_2 IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_event,
  CASE state_id WHEN 'CA' THEN snap_CA WHEN 'TX' THEN snap_TX WHEN 'WI' THEN snap_WI END AS snap
FROM v LEFT JOIN wp USING (store_id, item_id, wm_yr_wk)
