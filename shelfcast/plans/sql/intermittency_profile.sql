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
),
f AS (SELECT *, min(date) FILTER (WHERE sales > 0) OVER (PARTITION BY id) AS first_sale FROM v),
a AS (SELECT id, count(*) AS n, count(*) FILTER (WHERE sales > 0) AS np,
             avg(sales) FILTER (WHERE sales > 0) AS m, stddev_pop(sales) FILTER (WHERE sales > 0) AS s
      FROM f WHERE date >= first_sale GROUP BY id)
SELECT id, n / np AS adi, pow(s / m, 2) AS cv2,
       CASE WHEN n / np < 1.32 AND pow(s / m, 2) < 0.49 THEN 'smooth'
            WHEN n / np < 1.32 THEN 'erratic'
            WHEN pow(s / m, 2) < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS pattern
FROM a
