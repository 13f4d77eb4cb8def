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
), z AS (SELECT id, date, date - CAST(row_number() OVER (PARTITION BY id ORDER BY date) AS INTEGER) AS g FROM v WHERE sales = 0),
runs AS (SELECT id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS length FROM z GROUP BY id, g),
last AS (SELECT id, max(date) AS last_date FROM v GROUP BY id),
best AS (SELECT id, length, start_date, end_date,
                row_number() OVER (PARTITION BY id ORDER BY length DESC, start_date) AS r FROM runs)
SELECT l.id, CAST(coalesce(b.length, 0) AS INTEGER) AS longest_run, b.start_date AS longest_start,
       b.end_date AS longest_end, CAST(coalesce(c.length, 0) AS INTEGER) AS current_run
FROM last l LEFT JOIN best b ON l.id = b.id AND b.r = 1
LEFT JOIN runs c ON c.id = l.id AND c.end_date = l.last_date
