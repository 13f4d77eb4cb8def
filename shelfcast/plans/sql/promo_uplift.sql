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
u AS (SELECT store_id, item_id, wm_yr_wk, sum(sales) AS units FROM v GROUP BY 1, 2, 3),
pr AS (SELECT wp.*, coalesce(u.units, 0) AS units FROM wp LEFT JOIN u USING (store_id, item_id, wm_yr_wk)),
n AS (SELECT item_id, price, units,
        lag(price) OVER w AS pp, lead(price) OVER w AS np, lag(units) OVER w AS pu, lead(units) OVER w AS nu
      FROM pr WINDOW w AS (PARTITION BY store_id, item_id ORDER BY wm_yr_wk)),
a AS (SELECT regexp_extract(item_id, '^(.*)_[^_]*$', 1) AS dept_id, count(*) AS n_promos,
             CAST(sum(units) AS BIGINT) AS promo_units, sum((pu + nu) / 2) AS base_units
      FROM n WHERE price < 0.9 * pp AND price < 0.9 * np GROUP BY 1)
SELECT *, CASE WHEN base_units = 0 THEN NULL ELSE promo_units / base_units END AS uplift FROM a
