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
        WHERE sell_price > 0 GROUP BY store_id, item_id, wm_yr_wk), w AS (SELECT id, store_id, item_id, wm_yr_wk, CAST(sum(sales) AS BIGINT) AS units, count(*) AS n_days
       FROM v GROUP BY id, store_id, item_id, wm_yr_wk),
ws AS (SELECT w.*, wp.price, w.units * wp.price AS revenue FROM w LEFT JOIN wp USING (store_id, item_id, wm_yr_wk)),
c AS (SELECT item_id, ln(price) - avg(ln(price)) OVER (PARTITION BY id) AS xc,
             ln(units + 1) - avg(ln(units + 1)) OVER (PARTITION BY id) AS yc
      FROM ws WHERE price IS NOT NULL)
SELECT regexp_extract(item_id, '^(.*)_[^_]*$', 1) AS dept_id,
       CASE WHEN sum(xc * xc) = 0 THEN NULL ELSE sum(xc * yc) / sum(xc * xc) END AS elasticity,
       count(*) AS n_rows
FROM c GROUP BY 1
