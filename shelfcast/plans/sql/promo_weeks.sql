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
n AS (SELECT store_id, item_id, wm_yr_wk, price,
             lag(price) OVER (PARTITION BY store_id, item_id ORDER BY wm_yr_wk) AS prev_price,
             lead(price) OVER (PARTITION BY store_id, item_id ORDER BY wm_yr_wk) AS next_price FROM wp),
u AS (SELECT store_id, item_id, wm_yr_wk, sum(sales) AS units FROM v GROUP BY 1, 2, 3)
SELECT n.store_id, n.item_id, n.wm_yr_wk, n.price, n.prev_price, n.next_price, 1 - n.price / n.prev_price AS depth,
       CAST(coalesce(u.units, 0) AS BIGINT) AS units
FROM n LEFT JOIN u USING (store_id, item_id, wm_yr_wk)
WHERE n.price < 0.9 * n.prev_price AND n.price < 0.9 * n.next_price
