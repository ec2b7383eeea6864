-- Figures of the report as of 2024-03-12 that polls received after 05:00 UTC of that day changed.
WITH {shared},
versions AS (
  SELECT m.*, v.version, CASE WHEN m.local_ts >= TIMESTAMP '2024-03-11 23:00' THEN 1 ELSE 0 END AS in_hour
  FROM matched m JOIN clean_polls p USING (poll_id) JOIN (VALUES ('published'), ('restated')) v(version)
    ON v.version = 'restated' OR p.received_at <= TIMESTAMP '2024-03-12 05:00'
  WHERE m.local_ts >= TIMESTAMP '2024-03-05' AND m.local_ts < TIMESTAMP '2024-03-12'
),
kinds AS (
  SELECT *, 'week' AS kind FROM versions
  UNION ALL SELECT *, 'day' FROM versions WHERE local_date = DATE '2024-03-11'
  UNION ALL SELECT *, 'hour' FROM versions WHERE in_hour = 1
),
parts AS (
  SELECT version, kind, store_id, local_date, shift_start_us, shift_end_us, status,
         coalesce(lead(local_time_us) OVER w, shift_end_us) - CASE WHEN row_number() OVER w = 1 THEN shift_start_us ELSE local_time_us END AS us
  FROM kinds WINDOW w AS (PARTITION BY version, kind, store_id, local_date, shift_start_us, shift_end_us ORDER BY local_time_us, poll_id)
),
shifts AS (
  SELECT version, kind, store_id, shift_end_us - shift_start_us AS length, coalesce(sum(us) FILTER (WHERE status = 'active'), 0) AS up
  FROM parts GROUP BY version, kind, store_id, local_date, shift_start_us, shift_end_us
),
stores AS (
  SELECT version, kind, store_id,
         CASE kind WHEN 'hour' THEN least(sum(least(up, 3600000000)), 3600000000) ELSE sum(up) END AS uptime,
         CASE kind WHEN 'hour' THEN least(sum(least(length, 3600000000) - least(up, 3600000000)), 3600000000) ELSE sum(length - up) END AS downtime
  FROM shifts GROUP BY version, kind, store_id
),
figures AS (
  SELECT store_id, version, 'uptime_last_' || kind AS measure, uptime AS us FROM stores
  UNION ALL SELECT store_id, version, 'downtime_last_' || kind, downtime FROM stores
)
SELECT store_id, measure, CAST(max(us) FILTER (WHERE version = 'published') AS BIGINT) AS published,
       CAST(max(us) FILTER (WHERE version = 'restated') AS BIGINT) AS restated
FROM figures GROUP BY ALL HAVING published IS DISTINCT FROM restated
