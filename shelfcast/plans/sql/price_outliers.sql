WITH med AS (SELECT item_id, median(sell_price) AS median_price FROM sell_prices WHERE sell_price > 0 GROUP BY item_id),
t AS (SELECT p.store_id, p.item_id, p.wm_yr_wk, p.sell_price, m.median_price,
        CASE WHEN p.sell_price IS NULL THEN 'null' WHEN p.sell_price <= 0 THEN 'not_positive'
             WHEN p.sell_price > 3 * m.median_price THEN 'high' WHEN p.sell_price < m.median_price / 3 THEN 'low' END AS reason
      FROM sell_prices p LEFT JOIN med m ON p.item_id = m.item_id)
SELECT * FROM t WHERE reason IS NOT NULL
