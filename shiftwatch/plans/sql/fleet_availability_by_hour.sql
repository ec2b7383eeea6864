-- For every UTC hour from 2024-03-01 00:00 to 2024-03-14 23:00: stores last seen active and inactive.
WITH {shared},
hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-03-01 00:00:00', TIMESTAMP '2024-03-14 23:00:00', INTERVAL 1 HOUR)) AS hour_start),
last_at AS (
  SELECT h.hour_start, p.store_id, arg_max(p.status, (p.timestamp_utc, p.poll_id)) AS status
  FROM hours h JOIN clean_polls p ON p.timestamp_utc <= h.hour_start
  GROUP BY h.hour_start, p.store_id
)
SELECT h.hour_start,
       CAST(count(*) FILTER (WHERE l.status = 'active') AS BIGINT) AS active_stores,
       CAST(count(*) FILTER (WHERE l.status = 'inactive') AS BIGINT) AS inactive_stores
FROM hours h LEFT JOIN last_at l USING (hour_start)
GROUP BY h.hour_start
