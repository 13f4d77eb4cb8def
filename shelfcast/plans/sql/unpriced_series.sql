SELECT store_id, item_id, count(DISTINCT day) AS n_days, CAST(sum(sales) AS BIGINT) AS units
FROM sales_train s
WHERE NOT EXISTS (SELECT 1 FROM sell_prices p WHERE p.store_id = s.store_id AND p.item_id = s.item_id)
GROUP BY store_id, item_id
