WITH valid AS (
  SELECT DISTINCT ON (event_id) e.*, c.date FROM sales_feed e JOIN calendar_days c ON e.day = c.d
  WHERE e.store_id = substr(e.id, length(e.item_id) + 2) AND (e.op = 'delete' OR e.op = 'upsert' AND e.sales >= 0)
  ORDER BY event_id
)
SELECT d.event_id AS delete_event_id, d.id, d.day, d.event_ts AS delete_ts,
       u.event_id AS upsert_event_id, u.event_ts AS upsert_ts, u.sales
FROM valid d LEFT JOIN valid u
  ON u.op = 'upsert' AND u.id = d.id AND u.day = d.day AND u.event_ts >= d.event_ts - INTERVAL 264 HOURS
  AND (u.event_ts < d.event_ts OR u.event_ts = d.event_ts AND (u.ingest_ts < d.ingest_ts
       OR u.ingest_ts = d.ingest_ts AND u.event_id < d.event_id))
WHERE d.op = 'delete'
