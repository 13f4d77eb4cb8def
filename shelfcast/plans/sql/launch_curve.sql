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
life AS (SELECT id, dept_id, min(date) AS first_date, max(date) AS last_date,
                min(date) FILTER (WHERE sales > 0) AS launch FROM v GROUP BY id, dept_id),
new AS (SELECT * FROM life WHERE first_date > DATE '2019-03-01' AND launch IS NOT NULL),
weeks AS (SELECT n.id, n.dept_id, n.launch, g.week FROM new n, range(0, 26) g(week)
          WHERE n.launch + CAST(g.week * 7 + 6 AS INTEGER) <= n.last_date),
sums AS (SELECT v.id, CAST(floor((v.date - n.launch) / 7) AS INTEGER) AS week, sum(v.sales) AS units
         FROM v JOIN new n ON v.id = n.id
         WHERE v.date - n.launch >= 0 AND v.date - n.launch < 182 GROUP BY 1, 2)
SELECT w.dept_id, CAST(w.week AS INTEGER) AS week, count(*) AS n_series, avg(coalesce(s.units, 0)) AS mean_units
FROM weeks w LEFT JOIN sums s ON w.id = s.id AND w.week = s.week
GROUP BY w.dept_id, w.week
