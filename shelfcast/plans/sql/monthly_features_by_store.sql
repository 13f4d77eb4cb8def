WITH enriched AS (SELECT s.*, c.* EXCLUDE (d), p.sell_price
  FROM sales_train s LEFT JOIN calendar_days c ON s.day = c.d
  LEFT JOIN sell_prices p ON p.store_id = s.store_id AND p.item_id = s.item_id AND p.wm_yr_wk = c.wm_yr_wk),
means AS (SELECT store_id, id, avg(sell_price) AS mean_price FROM enriched WHERE id IS NOT NULL GROUP BY store_id, id),
cleaned AS (SELECT e.* REPLACE (coalesce(e.sell_price, m.mean_price) AS sell_price,
                                CASE WHEN e.sales < 0 OR e.sales IS NULL THEN 0 ELSE e.sales END AS sales)
            FROM enriched e LEFT JOIN means m ON e.id = m.id AND e.store_id = m.store_id)
SELECT store_id, dept_id, year, month, CAST(sum(sales) AS BIGINT) AS sales,
       avg(sell_price) AS sell_price, count(event_name_1) AS event_name_1,
       count(event_name_2) AS event_name_2, CAST(sum(snap_WI) AS BIGINT) AS snap_WI
FROM cleaned GROUP BY store_id, dept_id, year, month
