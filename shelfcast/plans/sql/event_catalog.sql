WITH s AS (SELECT date, event_name_1 AS name, event_type_1 AS type FROM calendar_days WHERE event_name_1 IS NOT NULL
           UNION ALL SELECT date, event_name_2, event_type_2 FROM calendar_days WHERE event_name_2 IS NOT NULL),
n AS (SELECT *, lower(regexp_replace(trim(regexp_replace(name, '\s', ' ', 'g')), ' +', ' ', 'g')) AS event FROM s)
SELECT event, CASE WHEN min(type) = max(type) AND count(type) = count(*) THEN min(type) END AS event_type,
       count(DISTINCT date) AS n_days, min(date) AS first_date, max(date) AS last_date
FROM n GROUP BY event
