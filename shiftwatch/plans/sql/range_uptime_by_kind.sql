-- Uptime and downtime per store in each of four ranges; hours are capped.
WITH {shared},
ranges(kind, s, e) AS (VALUES
  ('week', TIMESTAMP '2024-03-04', TIMESTAMP '2024-03-11'), ('day', TIMESTAMP '2024-03-09', TIMESTAMP '2024-03-10'),
  ('day', TIMESTAMP '2024-03-10', TIMESTAMP '2024-03-11'), ('hour', TIMESTAMP '2024-03-08 12:00', TIMESTAMP '2024-03-08 13:00')
),
parts AS (
  SELECT kind, s, e, store_id, local_date, shift_start_us, shift_end_us, status,
         coalesce(lead(local_time_us) OVER w, shift_end_us) - CASE WHEN row_number() OVER w = 1 THEN shift_start_us ELSE local_time_us END AS us
  FROM matched JOIN ranges ON local_ts >= s AND local_ts < e
  WINDOW w AS (PARTITION BY kind, s, e, store_id, local_date, shift_start_us, shift_end_us ORDER BY local_time_us, poll_id)
),
shifts AS (
  SELECT kind, s, e, store_id, shift_end_us - shift_start_us AS length, coalesce(sum(us) FILTER (WHERE status = 'active'), 0) AS up
  FROM parts GROUP BY kind, s, e, store_id, local_date, shift_start_us, shift_end_us
)
SELECT kind, s AS range_start, e AS range_end, store_id,
       CAST(CASE kind WHEN 'hour' THEN least(sum(least(up, 3600000000)), 3600000000) ELSE sum(up) END AS BIGINT) AS uptime_us,
       CAST(CASE kind WHEN 'hour' THEN least(sum(least(length, 3600000000) - least(up, 3600000000)), 3600000000) ELSE sum(length - up) END AS BIGINT) AS downtime_us
FROM shifts GROUP BY kind, s, e, store_id
