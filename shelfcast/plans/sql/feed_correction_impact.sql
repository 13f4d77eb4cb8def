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
FROM w WHERE op = 'upsert'
),
cal AS (SELECT d, year, month FROM calendar_days),
b AS (SELECT substr(h.id, length(regexp_extract(h.id, '^(.*)_[^_]+_[^_]+$', 1)) + 2) AS store_id, c.year, c.month,
             CAST(sum(h.sales) AS BIGINT) AS units_before
      FROM hist h JOIN cal c ON h.day = c.d GROUP BY 1, 2, 3),
a AS (SELECT substr(m.id, length(regexp_extract(m.id, '^(.*)_[^_]+_[^_]+$', 1)) + 2) AS store_id, c.year, c.month,
             CAST(sum(m.sales) AS BIGINT) AS units_after
      FROM merged m JOIN cal c ON m.day = c.d GROUP BY 1, 2, 3),
ch AS (SELECT substr(w.id, length(regexp_extract(w.id, '^(.*)_[^_]+_[^_]+$', 1)) + 2) AS store_id, c.year, c.month,
              count(*) AS changed_pairs
       FROM w JOIN cal c ON w.day = c.d GROUP BY 1, 2, 3)
SELECT coalesce(b.store_id, a.store_id) AS store_id, coalesce(b.year, a.year) AS year,
       coalesce(b.month, a.month) AS month, b.units_before, a.units_after,
       coalesce(a.units_after, 0) - coalesce(b.units_before, 0) AS delta, coalesce(ch.changed_pairs, 0) AS changed_pairs
FROM b FULL JOIN a ON a.store_id = b.store_id AND a.year = b.year AND a.month = b.month
LEFT JOIN ch ON ch.store_id = coalesce(b.store_id, a.store_id) AND ch.year = coalesce(b.year, a.year)
            AND ch.month = coalesce(b.month, a.month)
