WITH enriched AS (SELECT s.*, c.* EXCLUDE (d), p.sell_price
  FROM sales_train s LEFT JOIN calendar_days c ON s.day = c.d
  LEFT JOIN sell_prices p ON p.store_id = s.store_id AND p.item_id = s.item_id AND p.wm_yr_wk = c.wm_yr_wk)
SELECT store_id, year, max(sales) AS sales, avg(sell_price) AS sell_price,
       min(wm_yr_wk) AS wm_yr_wk, count(event_name_1) AS event_name_1
FROM enriched GROUP BY store_id, year
