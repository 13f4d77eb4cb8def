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
       JOIN calendar_days c ON c.date = (SELECT e FROM endd) + CAST(g.step AS INTEGER)),
pos AS (SELECT id, date, sales, row_number() OVER (PARTITION BY id ORDER BY date) AS pos FROM v),
sold AS (SELECT id, sales, row_number() OVER (PARTITION BY id ORDER BY date) AS j,
                pos - coalesce(lag(pos) OVER (PARTITION BY id ORDER BY date), 0) AS q
         FROM pos WHERE sales > 0),
rec AS (SELECT * FROM (
  WITH RECURSIVE r(id, j, z, p) AS (
    SELECT id, j, CAST(sales AS DOUBLE), CAST(q AS DOUBLE) FROM sold WHERE j = 1
    UNION ALL
    SELECT s.id, s.j, r.z + 0.1 * (s.sales - r.z), r.p + 0.1 * (s.q - r.p)
    FROM r JOIN sold s ON s.id = r.id AND s.j = r.j + 1)
  SELECT id, arg_max(z, j) AS z, arg_max(p, j) AS p FROM r GROUP BY id))
SELECT h.id, h.day, h.date, coalesce(rec.z / rec.p, 0.0) AS forecast FROM hz h LEFT JOIN rec ON rec.id = h.id
