WITH ev AS (SELECT DISTINCT ON (event_id) * FROM sales_feed ORDER BY event_id),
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
hist AS (SELECT DISTINCT * FROM sales_train WHERE id IS NOT NULL),
merged AS (
SELECT h.* FROM hist h WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.id = h.id AND w.day = h.day)
UNION ALL
SELECT id, item_id, regexp_extract(item_id, '^(.*)_[^_]*$', 1) AS dept_id,
       split_part(regexp_extract(item_id, '^(.*)_[^_]*$', 1), '_', 1) AS cat_id, store_id,
       split_part(store_id, '_', 1) AS state_id, day, sales
FROM w WHERE op = 'upsert'),
loads AS (SELECT *, 1 AS n_old, 0 AS n_new FROM sales_train UNION ALL SELECT *, 0, 1 FROM merged)
SELECT id, item_id, dept_id, cat_id, store_id, state_id, day, sales, CAST(sum(n_old) AS BIGINT) AS n_old, CAST(sum(n_new) AS BIGINT) AS n_new
FROM loads GROUP BY ALL HAVING sum(n_old) <> sum(n_new)
