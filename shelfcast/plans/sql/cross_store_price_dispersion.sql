WITH wp AS (SELECT store_id, item_id, wm_yr_wk, min(sell_price) AS price FROM sell_prices
        WHERE sell_price > 0 GROUP BY store_id, item_id, wm_yr_wk)
SELECT item_id, wm_yr_wk, count(*) AS n_stores, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS mean_price, stddev_samp(price) AS std_price, max(price) / min(price) - 1 AS spread
FROM wp GROUP BY item_id, wm_yr_wk HAVING count(*) >= 2
