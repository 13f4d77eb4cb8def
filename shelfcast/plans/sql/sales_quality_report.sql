WITH f AS (SELECT s.*, c.d IS NOT NULL AS known,
                  EXISTS (SELECT 1 FROM sell_prices p WHERE p.store_id = s.store_id AND p.item_id = s.item_id
                          AND p.wm_yr_wk = c.wm_yr_wk) AS priced
           FROM sales_train s LEFT JOIN calendar_days c ON s.day = c.d),
keys AS (SELECT count(*) AS n, count(DISTINCT sales) AS k FROM sales_train WHERE id IS NOT NULL GROUP BY id, day),
r AS (
  SELECT 'rows' AS "check", CAST(count(*) AS BIGINT) AS n FROM f
  UNION ALL SELECT 'null_id', count(*) FILTER (WHERE id IS NULL) FROM f
  UNION ALL SELECT 'null_sales', count(*) FILTER (WHERE sales IS NULL) FROM f
  UNION ALL SELECT 'negative_sales', count(*) FILTER (WHERE sales < 0) FROM f
  UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM sales_train) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_train))
  UNION ALL SELECT 'conflicting_key', CAST(coalesce(sum(n) FILTER (WHERE k >= 2), 0) AS BIGINT) FROM keys
  UNION ALL SELECT 'unknown_day', count(*) FILTER (WHERE NOT known) FROM f
  UNION ALL SELECT 'bad_store_label', count(*) FILTER (WHERE store_id IS NULL OR store_id NOT IN ('CA_1','CA_2','CA_3','CA_4','CA_5','CA_6','CA_7','CA_8','CA_9','CA_10','CA_11','CA_12','TX_1','TX_2','TX_3','TX_4','TX_5','TX_6','TX_7','TX_8','TX_9','TX_10','WI_1','WI_2','WI_3','WI_4','WI_5','WI_6','WI_7','WI_8')) FROM f
  UNION ALL SELECT 'no_price', count(*) FILTER (WHERE NOT priced) FROM f)
SELECT "check", n, n / (SELECT count(*) FROM sales_train) AS share FROM r
