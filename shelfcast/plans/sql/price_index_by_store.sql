WITH wp AS (SELECT store_id, item_id, wm_yr_wk, min(sell_price) AS price FROM sell_prices
        WHERE sell_price > 0 GROUP BY store_id, item_id, wm_yr_wk),
b AS (SELECT *, first_value(price) OVER (PARTITION BY store_id, item_id ORDER BY wm_yr_wk) AS base FROM wp)
SELECT store_id, wm_yr_wk, avg(price / base) * 100 AS index, count(*) AS n_items FROM b GROUP BY store_id, wm_yr_wk
