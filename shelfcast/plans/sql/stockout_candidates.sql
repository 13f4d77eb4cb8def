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
        WHERE sell_price > 0 GROUP BY store_id, item_id, wm_yr_wk),
m AS (SELECT v.*, avg(sales) OVER (PARTITION BY id) AS mean_units FROM v),
f AS (SELECT m.*, (wp.price IS NOT NULL)::INTEGER AS priced FROM m LEFT JOIN wp USING (store_id, item_id, wm_yr_wk)
      WHERE m.sales = 0 AND m.mean_units >= 1),
z AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY id ORDER BY date) AS INTEGER) AS g FROM f),
r AS (SELECT id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS length,
             min(priced) AS all_priced, any_value(mean_units) AS mean_units FROM z GROUP BY id, g)
SELECT id, start_date, end_date, length, mean_units FROM r WHERE length >= 14 AND all_priced = 1
