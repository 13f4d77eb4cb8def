WITH wp AS (SELECT store_id, item_id, wm_yr_wk, min(sell_price) AS price FROM sell_prices
        WHERE sell_price > 0 GROUP BY store_id, item_id, wm_yr_wk),
c AS (SELECT *, CASE WHEN price = lag(price) OVER (PARTITION BY store_id, item_id ORDER BY wm_yr_wk) THEN 0 ELSE 1 END AS ch FROM wp),
r AS (SELECT *, sum(ch) OVER (PARTITION BY store_id, item_id ORDER BY wm_yr_wk ROWS UNBOUNDED PRECEDING) AS run FROM c),
runs AS (SELECT store_id, item_id, min(wm_yr_wk) AS valid_from_week, max(wm_yr_wk) AS valid_to_week,
       any_value(price) AS price, count(*) AS n_weeks
FROM r GROUP BY store_id, item_id, run),
near AS (SELECT *, lag(price) OVER s AS before, lead(price) OVER s AS after FROM runs
  WINDOW s AS (PARTITION BY store_id, item_id ORDER BY valid_from_week)),
weeks AS (SELECT wm_yr_wk, min(date) AS first_date, max(date) AS last_date FROM calendar_days GROUP BY wm_yr_wk),
promos AS (SELECT n.store_id, n.item_id, f.first_date AS start_date, t.last_date AS end_date, n.price
  FROM near n JOIN weeks f ON f.wm_yr_wk = n.valid_from_week JOIN weeks t ON t.wm_yr_wk = n.valid_to_week
  WHERE n.price < 0.9 * n.before AND n.price < 0.9 * n.after),
s AS (SELECT date, event_name_1 AS name, event_type_1 AS type FROM calendar_days WHERE event_name_1 IS NOT NULL
           UNION ALL SELECT date, event_name_2, event_type_2 FROM calendar_days WHERE event_name_2 IS NOT NULL),
n AS (SELECT *, lower(regexp_replace(trim(regexp_replace(name, '\s', ' ', 'g')), ' +', ' ', 'g')) AS event FROM s),
events AS (SELECT DISTINCT event, date AS event_date FROM n)
SELECT p.*, e.event, e.event_date,
       CAST(least(p.end_date, e.event_date) - greatest(p.start_date, e.event_date - 6) + 1 AS INTEGER) AS overlap_days
FROM promos p JOIN events e ON p.start_date <= e.event_date AND p.end_date >= e.event_date - 6
