SELECT t.store_id, t.item_id, t.wm_yr_wk, p.sell_price
FROM (SELECT DISTINCT s.store_id, s.item_id, c.wm_yr_wk
      FROM sales_train s JOIN calendar_days c ON s.day = c.d) t
LEFT JOIN sell_prices p
  ON p.store_id = t.store_id AND p.item_id = t.item_id AND p.wm_yr_wk = t.wm_yr_wk
