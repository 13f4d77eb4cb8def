WITH enriched AS (SELECT s.*, c.* EXCLUDE (d), p.sell_price
  FROM sales_train s LEFT JOIN calendar_days c ON s.day = c.d
  LEFT JOIN sell_prices p ON p.store_id = s.store_id AND p.item_id = s.item_id AND p.wm_yr_wk = c.wm_yr_wk),
monthly AS (SELECT store_id, dept_id, year, month, CAST(sum(sales) AS BIGINT) AS sales,
       avg(sell_price) AS sell_price, count(event_name_1) AS event_name_1,
       count(event_name_2) AS event_name_2, CAST(sum(snap_WI) AS BIGINT) AS snap_WI FROM enriched GROUP BY store_id, dept_id, year, month)
SELECT *, lag(sales, 1) OVER w AS lag_1, lag(sales, 3) OVER w AS lag_3, lag(sales, 12) OVER w AS lag_12
FROM monthly
WINDOW w AS (PARTITION BY store_id, dept_id ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST)
