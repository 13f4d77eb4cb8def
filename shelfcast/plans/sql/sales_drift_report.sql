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
ev AS (SELECT DISTINCT ON (event_id) * FROM sales_feed ORDER BY event_id),
chk AS (SELECT e.*, CASE WHEN e.op IS NULL OR e.op NOT IN ('upsert', 'delete') THEN 'bad_op'
    WHEN e.day IS NULL OR e.day NOT IN (SELECT d FROM calendar_days) THEN 'bad_day'
    WHEN e.store_id IS DISTINCT FROM substr(e.id, length(e.item_id) + 2) THEN 'bad_store'
    WHEN e.op = 'upsert' AND e.sales IS NULL THEN 'null_sales'
    WHEN e.op = 'upsert' AND e.sales < 0 THEN 'negative_sales' END AS reason FROM ev e),
val AS (SELECT * FROM chk WHERE reason IS NULL),
win AS (SELECT *, count(*) OVER (PARTITION BY id, day) AS n_events,
               row_number() OVER (PARTITION BY id, day ORDER BY event_ts DESC, ingest_ts DESC, event_id DESC) AS r
        FROM val),
w AS (SELECT * FROM win WHERE r = 1),
loads AS (SELECT store_id, dept_id, sales, 0 AS new FROM v WHERE date > (SELECT e FROM endd) - 364
  UNION ALL
  SELECT substr(w.id, length(i.item) + 2), regexp_extract(i.item, '^(.*)_[^_]*$', 1), w.sales, 1
  FROM w JOIN calendar_days c ON c.d = w.day, LATERAL (SELECT regexp_extract(w.id, '^(.*)_[^_]+_[^_]+$', 1) AS item) i
  WHERE w.op = 'upsert' AND c.date > (SELECT e FROM endd) AND c.date <= (SELECT e FROM endd) + 28),
totals AS (SELECT store_id, dept_id, count(*) FILTER (WHERE new = 0) AS n_old, count(*) FILTER (WHERE new = 1) AS n_new,
  avg(sales) FILTER (WHERE new = 0) AS mean_old, avg(sales) FILTER (WHERE new = 1) AS mean_new FROM loads GROUP BY ALL),
steps AS (SELECT u.store_id, u.dept_id, u.sales, abs(count(*) FILTER (WHERE b.new = 0) / t.n_old - count(*) FILTER (WHERE b.new = 1) / t.n_new) AS apart
  FROM (SELECT DISTINCT store_id, dept_id, sales FROM loads) u JOIN totals t USING (store_id, dept_id)
  JOIN loads b ON b.store_id = u.store_id AND b.dept_id = u.dept_id AND b.sales <= u.sales
  WHERE t.n_old > 0 AND t.n_new > 0 GROUP BY u.store_id, u.dept_id, u.sales, t.n_old, t.n_new)
SELECT t.*, (SELECT max(apart) FROM steps s WHERE s.store_id = t.store_id AND s.dept_id = t.dept_id) AS distance FROM totals t
