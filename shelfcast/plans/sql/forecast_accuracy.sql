WITH pairs AS (
  SELECT id, regexp_extract(id, '^(.*)_[^_]+_[^_]+$', 1) AS item_id, day,
         CAST(greatest(coalesce(max(sales), 0), 0) AS INTEGER) AS sales
  FROM sales_train
  WHERE id IS NOT NULL AND day IN (SELECT d FROM calendar_days)
  GROUP BY id, day
), keyed AS (
  SELECT *, substr(id, length(item_id) + 2) AS store_id,
         regexp_extract(item_id, '^(.*)_[^_]*$', 1) AS dept_id
  FROM pairs
), v AS (
  SELECT k.id, k.item_id, k.store_id, split_part(k.store_id, '_', 1) AS state_id, k.dept_id,
         split_part(k.dept_id, '_', 1) AS cat_id, k.day, k.sales, c.* EXCLUDE (d)
  FROM keyed k JOIN calendar_days c ON k.day = c.d
), endd AS (SELECT max(date) AS e FROM v),
ser AS (SELECT DISTINCT id FROM v WHERE date = (SELECT e FROM endd)),
hz AS (SELECT s.id, g.step, c.d AS day, c.date FROM ser s, range(1, 29) g(step)
       JOIN calendar_days c ON c.date = (SELECT e FROM endd) + CAST(g.step AS INTEGER)), wp AS (SELECT store_id, item_id, wm_yr_wk, min(sell_price) AS price FROM sell_prices
        WHERE sell_price > 0 GROUP BY store_id, item_id, wm_yr_wk),
sn AS (SELECT h.id, h.day, v.sales AS forecast
       FROM hz h LEFT JOIN v ON v.id = h.id AND v.date = h.date - CAST(7 * ceil(h.step / 7) AS INTEGER)),
mm AS (SELECT id, avg(sales) AS f FROM v WHERE date > (SELECT e FROM endd) - 28 GROUP BY id),
ma AS (SELECT h.id, h.day, mm.f AS forecast FROM hz h LEFT JOIN mm ON mm.id = h.id),
ev AS (SELECT DISTINCT ON (event_id) * FROM sales_feed ORDER BY event_id),
val AS (SELECT * FROM ev e WHERE e.op IN ('upsert', 'delete') AND e.day IN (SELECT d FROM calendar_days)
          AND e.store_id = substr(e.id, length(e.item_id) + 2)
          AND NOT (e.op = 'upsert' AND (e.sales IS NULL OR e.sales < 0))),
win AS (SELECT *, row_number() OVER (PARTITION BY id, day ORDER BY event_ts DESC, ingest_ts DESC, event_id DESC) AS r FROM val),
act AS (SELECT id, day, CASE WHEN op = 'upsert' THEN sales ELSE 0 END AS actual FROM win WHERE r = 1),
fs AS (SELECT id, min(date) FILTER (WHERE sales > 0) AS f FROM v GROUP BY id),
sc AS (SELECT x.id, avg(power(x.sales - x.prev, 2)) AS scale
       FROM (SELECT id, date, sales, lag(sales) OVER (PARTITION BY id ORDER BY date) AS prev FROM v) x
       JOIN fs ON fs.id = x.id WHERE x.date > fs.f GROUP BY x.id),
rev AS (SELECT v.id, coalesce(sum(v.sales * wp.price), 0) AS rev FROM v LEFT JOIN wp USING (store_id, item_id, wm_yr_wk)
        WHERE v.date > (SELECT e FROM endd) - 28 GROUP BY v.id),
err AS (SELECT 'seasonal_naive' AS method, f.id, avg(power(coalesce(a.actual, 0) - coalesce(f.forecast, 0), 2)) AS mse
        FROM sn f LEFT JOIN act a ON a.id = f.id AND a.day = f.day GROUP BY f.id
        UNION ALL
        SELECT 'moving_average', f.id, avg(power(coalesce(a.actual, 0) - coalesce(f.forecast, 0), 2))
        FROM ma f LEFT JOIN act a ON a.id = f.id AND a.day = f.day GROUP BY f.id),
per AS (SELECT e.method, e.id, sqrt(e.mse / s.scale) AS rmsse, coalesce(r.rev, 0) AS rev
        FROM err e JOIN sc s ON s.id = e.id AND s.scale > 0 LEFT JOIN rev r ON r.id = e.id)
SELECT method, sum(rev * rmsse) / sum(rev) AS wrmsse, count(*) AS n_series FROM per GROUP BY method
