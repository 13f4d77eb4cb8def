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
ranked AS (SELECT state_id, item_id, avg(sales) AS mean_units, count(DISTINCT store_id) AS n_stores
  FROM v WHERE date > (SELECT e FROM endd) - 28 GROUP BY state_id, item_id),
lacking AS (SELECT s.store_id, r.item_id, r.mean_units, r.n_stores
  FROM (SELECT DISTINCT store_id, state_id FROM v) s JOIN ranked r ON r.state_id = s.state_id
  WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.store_id = s.store_id AND v.item_id = r.item_id)),
places AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY mean_units DESC, item_id) AS rank FROM lacking)
SELECT store_id, CAST(rank AS INTEGER) AS rank, item_id, mean_units, n_stores FROM places WHERE rank <= 10
