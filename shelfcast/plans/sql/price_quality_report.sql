WITH cw AS (SELECT DISTINCT wm_yr_wk FROM calendar_days),
num AS (SELECT wm_yr_wk, row_number() OVER (ORDER BY wm_yr_wk) AS wn FROM cw),
span AS (SELECT store_id, item_id, min(wm_yr_wk) FILTER (WHERE sell_price IS NOT NULL) AS lo,
                max(wm_yr_wk) FILTER (WHERE sell_price IS NOT NULL) AS hi FROM sell_prices GROUP BY 1, 2),
gaps AS (SELECT s.store_id, s.item_id, c.wm_yr_wk FROM span s JOIN cw c ON c.wm_yr_wk > s.lo AND c.wm_yr_wk < s.hi
         WHERE NOT EXISTS (SELECT 1 FROM sell_prices p WHERE p.store_id = s.store_id AND p.item_id = s.item_id
                           AND p.wm_yr_wk = c.wm_yr_wk)),
keys AS (SELECT count(*) AS n, count(DISTINCT sell_price) AS k FROM sell_prices GROUP BY store_id, item_id, wm_yr_wk)
SELECT 'rows' AS "check", CAST(count(*) AS BIGINT) AS n FROM sell_prices
UNION ALL SELECT 'null_price', count(*) FILTER (WHERE sell_price IS NULL) FROM sell_prices
UNION ALL SELECT 'zero_price', count(*) FILTER (WHERE sell_price = 0) FROM sell_prices
UNION ALL SELECT 'negative_price', count(*) FILTER (WHERE sell_price < 0) FROM sell_prices
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM sell_prices) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sell_prices))
UNION ALL SELECT 'conflicting_key', CAST(coalesce(sum(n) FILTER (WHERE k >= 2), 0) AS BIGINT) FROM keys
UNION ALL SELECT 'unknown_week', count(*) FROM sell_prices WHERE wm_yr_wk NOT IN (SELECT wm_yr_wk FROM cw)
UNION ALL SELECT 'missing_week', count(*) FROM gaps
