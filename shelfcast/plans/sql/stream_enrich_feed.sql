WITH ev AS (SELECT DISTINCT ON (event_id) * FROM sales_feed ORDER BY event_id),
chk AS (SELECT e.*, CASE WHEN e.op IS NULL OR e.op NOT IN ('upsert', 'delete') THEN 'bad_op'
    WHEN e.day IS NULL OR e.day NOT IN (SELECT d FROM calendar_days) THEN 'bad_day'
    WHEN e.store_id IS DISTINCT FROM substr(e.id, length(e.item_id) + 2) THEN 'bad_store'
    WHEN e.op = 'upsert' AND e.sales IS NULL THEN 'null_sales'
    WHEN e.op = 'upsert' AND e.sales < 0 THEN 'negative_sales' END AS reason FROM ev e)
SELECT c.event_id, c.id, c.item_id, c.store_id, c.day, c.sales, k.date, k.wm_yr_wk, k.year, k.month, p.sell_price
FROM chk c JOIN calendar_days k ON c.day = k.d
LEFT JOIN sell_prices p ON p.store_id = c.store_id AND p.item_id = c.item_id AND p.wm_yr_wk = k.wm_yr_wk
WHERE c.reason IS NULL AND c.op = 'upsert'
