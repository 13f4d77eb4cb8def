WITH wp AS (SELECT store_id, item_id, wm_yr_wk, min(sell_price) AS price FROM sell_prices
        WHERE sell_price > 0 GROUP BY store_id, item_id, wm_yr_wk),
c AS (SELECT *, CASE WHEN price = lag(price) OVER (PARTITION BY store_id, item_id ORDER BY wm_yr_wk) THEN 0 ELSE 1 END AS ch FROM wp),
r AS (SELECT *, sum(ch) OVER (PARTITION BY store_id, item_id ORDER BY wm_yr_wk ROWS UNBOUNDED PRECEDING) AS run FROM c)
SELECT store_id, item_id, min(wm_yr_wk) AS valid_from_week, max(wm_yr_wk) AS valid_to_week,
       any_value(price) AS price, count(*) AS n_weeks
FROM r GROUP BY store_id, item_id, run
