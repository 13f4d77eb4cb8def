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
origins AS (SELECT (SELECT e FROM endd) - CAST(28 * k AS INTEGER) AS o FROM range(0, 4) g(k)),
active AS (SELECT v.id, o FROM v JOIN origins ON v.date = o),
known AS (SELECT a.o, v.* FROM v JOIN active a ON a.id = v.id AND v.date <= a.o),
average AS (SELECT id, o, avg(sales) AS level FROM known WHERE date > o - 28 GROUP BY id, o),
pos AS (SELECT o, id, date, sales, row_number() OVER (PARTITION BY o, id ORDER BY date) AS pos FROM known),
sold AS (SELECT o, id, sales, row_number() OVER (PARTITION BY o, id ORDER BY date) AS j,
                pos - coalesce(lag(pos) OVER (PARTITION BY o, id ORDER BY date), 0) AS q FROM pos WHERE sales > 0),
rec AS (SELECT * FROM (
  WITH RECURSIVE r(o, id, j, z, p) AS (
    SELECT o, id, j, CAST(sales AS DOUBLE), CAST(q AS DOUBLE) FROM sold WHERE j = 1
    UNION ALL
    SELECT s.o, s.id, s.j, r.z + 0.1 * (s.sales - r.z), r.p + 0.1 * (s.q - r.p)
    FROM r JOIN sold s ON s.o = r.o AND s.id = r.id AND s.j = r.j + 1)
  SELECT o, id, arg_max(z, j) / arg_max(p, j) AS level FROM r GROUP BY o, id)),
steps AS (SELECT a.id, a.o, a.o + CAST(h AS INTEGER) AS date, last.sales AS seasonal_naive, m.level AS moving_average, coalesce(c.level, 0.0) AS croston
  FROM active a CROSS JOIN range(1, 29) g(h) JOIN average m ON m.id = a.id AND m.o = a.o LEFT JOIN rec c ON c.id = a.id AND c.o = a.o
  LEFT JOIN v last ON last.id = a.id AND last.date = a.o + CAST(h - 7 * ceil(h / 7) AS INTEGER)),
errors AS (SELECT s.id, avg((v.sales - coalesce(seasonal_naive, 0)) ** 2) AS naive, avg((v.sales - moving_average) ** 2) AS average,
                  avg((v.sales - croston) ** 2) AS croston
  FROM steps s JOIN v ON v.id = s.id AND v.date = s.date WHERE s.o < (SELECT e FROM endd) GROUP BY s.id),
chosen AS (SELECT *, CASE WHEN naive <= least(naive, average, croston) + 1e-9 THEN 'seasonal_naive'
                          WHEN average <= least(naive, average, croston) + 1e-9 THEN 'moving_average' ELSE 'croston' END AS method FROM errors)
SELECT s.id, c.d AS day, s.date, coalesce(m.method, 'moving_average') AS method,
       CASE m.method WHEN 'seasonal_naive' THEN m.naive WHEN 'moving_average' THEN m.average WHEN 'croston' THEN m.croston END AS mse,
       CASE coalesce(m.method, 'moving_average') WHEN 'seasonal_naive' THEN CAST(s.seasonal_naive AS DOUBLE)
            WHEN 'moving_average' THEN s.moving_average ELSE s.croston END AS forecast
FROM steps s JOIN calendar_days c ON c.date = s.date LEFT JOIN chosen m ON m.id = s.id WHERE s.o = (SELECT e FROM endd)
