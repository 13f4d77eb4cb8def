WITH wp AS (SELECT store_id, item_id, wm_yr_wk, min(sell_price) AS price FROM sell_prices
        WHERE sell_price > 0 GROUP BY store_id, item_id, wm_yr_wk)
SELECT store_id, item_id, wm_yr_wk, price, max(price) OVER (PARTITION BY store_id, item_id) AS price_max,
       price / max(price) OVER (PARTITION BY store_id, item_id) AS price_norm,
       price / lag(price) OVER (PARTITION BY store_id, item_id ORDER BY wm_yr_wk) AS price_momentum,
       count(DISTINCT price) OVER (PARTITION BY store_id, item_id) AS n_prices
FROM wp
