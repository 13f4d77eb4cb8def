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
expected AS (SELECT DISTINCT id, store_id FROM v WHERE date = (SELECT e FROM endd)),
stores AS (SELECT store_id, count(*) AS n_expected FROM expected GROUP BY store_id),
ev AS (SELECT DISTINCT ON (event_id) * FROM sales_feed ORDER BY event_id),
chk AS (SELECT e.*, CASE WHEN e.op IS NULL OR e.op NOT IN ('upsert', 'delete') THEN 'bad_op'
    WHEN e.day IS NULL OR e.day NOT IN (SELECT d FROM calendar_days) THEN 'bad_day'
    WHEN e.store_id IS DISTINCT FROM substr(e.id, length(e.item_id) + 2) THEN 'bad_store'
    WHEN e.op = 'upsert' AND e.sales IS NULL THEN 'null_sales'
    WHEN e.op = 'upsert' AND e.sales < 0 THEN 'negative_sales' END AS reason FROM ev e),
val AS (SELECT * FROM chk WHERE reason IS NULL),
arrived AS (SELECT x.store_id, r.day, r.at, row_number() OVER (PARTITION BY x.store_id, r.day ORDER BY r.at) AS n
  FROM (SELECT id, day, min(ingest_ts) AS at FROM val WHERE op = 'upsert' GROUP BY id, day) r JOIN expected x ON x.id = r.id),
days AS (SELECT d AS day, date FROM calendar_days WHERE date > (SELECT e FROM endd) AND date <= (SELECT e FROM endd) + 28)
SELECT s.store_id, d.day, d.date, s.n_expected, count(a.n) AS n_reported,
       min(a.at) FILTER (WHERE 100 * a.n >= 95 * s.n_expected) AS complete_at
FROM stores s CROSS JOIN days d LEFT JOIN arrived a ON a.store_id = s.store_id AND a.day = d.day
GROUP BY s.store_id, d.day, d.date, s.n_expected
