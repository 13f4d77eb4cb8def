WITH valid AS (
  SELECT DISTINCT ON (event_id) e.*, c.date FROM sales_feed e JOIN calendar_days c ON e.day = c.d
  WHERE e.store_id = substr(e.id, length(e.item_id) + 2) AND (e.op = 'delete' OR e.op = 'upsert' AND e.sales >= 0)
  ORDER BY event_id
), arrivals AS (
  SELECT DISTINCT id, day, ingest_ts AS since FROM valid WHERE ingest_ts IS NOT NULL
), latest AS (
  SELECT a.id, a.day, a.since, CASE WHEN v.op = 'upsert' THEN v.sales END AS sales
  FROM arrivals a JOIN valid v ON v.id = a.id AND v.day = a.day AND v.ingest_ts <= a.since
  QUALIFY row_number() OVER (PARTITION BY a.id, a.day, a.since ORDER BY v.event_ts DESC, v.ingest_ts DESC, v.event_id DESC) = 1
), known AS (
  SELECT id, day, NULL AS since, CAST(greatest(coalesce(max(sales), 0), 0) AS INTEGER) AS sales
  FROM sales_train WHERE id IS NOT NULL AND day IN (SELECT d FROM calendar_days) GROUP BY id, day
  UNION ALL SELECT * FROM latest
), changes AS (
  SELECT * FROM known
  QUALIFY sales IS DISTINCT FROM lag(sales) OVER (PARTITION BY id, day ORDER BY since NULLS FIRST)
), spans AS (
  SELECT *, lead(since) OVER (PARTITION BY id, day ORDER BY since NULLS FIRST) AS until FROM changes
)
SELECT id, day, CAST(row_number() OVER (PARTITION BY id, day ORDER BY since NULLS FIRST) AS INTEGER) AS version,
       since AS known_from, until AS known_to, sales
FROM spans WHERE sales IS NOT NULL
