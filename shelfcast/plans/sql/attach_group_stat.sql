WITH enriched AS (SELECT s.*, c.* EXCLUDE (d), p.sell_price
  FROM sales_train s LEFT JOIN calendar_days c ON s.day = c.d
  LEFT JOIN sell_prices p ON p.store_id = s.store_id AND p.item_id = s.item_id AND p.wm_yr_wk = c.wm_yr_wk),
means AS (SELECT id, avg(sell_price) AS mean_price FROM enriched GROUP BY id)
SELECT e.*, m.mean_price FROM enriched e JOIN means m ON e.id = m.id
