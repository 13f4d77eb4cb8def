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
)
SELECT store_id, dept_id, year, CAST(sum(sales) FILTER (WHERE month = 1) AS BIGINT) AS m01, CAST(sum(sales) FILTER (WHERE month = 2) AS BIGINT) AS m02, CAST(sum(sales) FILTER (WHERE month = 3) AS BIGINT) AS m03, CAST(sum(sales) FILTER (WHERE month = 4) AS BIGINT) AS m04, CAST(sum(sales) FILTER (WHERE month = 5) AS BIGINT) AS m05, CAST(sum(sales) FILTER (WHERE month = 6) AS BIGINT) AS m06, CAST(sum(sales) FILTER (WHERE month = 7) AS BIGINT) AS m07, CAST(sum(sales) FILTER (WHERE month = 8) AS BIGINT) AS m08, CAST(sum(sales) FILTER (WHERE month = 9) AS BIGINT) AS m09, CAST(sum(sales) FILTER (WHERE month = 10) AS BIGINT) AS m10, CAST(sum(sales) FILTER (WHERE month = 11) AS BIGINT) AS m11, CAST(sum(sales) FILTER (WHERE month = 12) AS BIGINT) AS m12 FROM v GROUP BY store_id, dept_id, year
