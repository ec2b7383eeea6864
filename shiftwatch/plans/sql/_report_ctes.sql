-- The documented three-range report (without run id), for statements built on it.
anchor AS (SELECT max(local_ts) AS a FROM local_polls),
rng AS (SELECT date_trunc('day', a) AS d, date_trunc('hour', a) AS h FROM anchor WHERE a IS NOT NULL),
tagged AS (
  SELECT m.*, 'week' AS kind FROM matched m, rng WHERE m.local_ts >= rng.d - INTERVAL 7 DAY AND m.local_ts < rng.d
  UNION ALL
  SELECT m.*, 'day' AS kind FROM matched m, rng WHERE m.local_ts >= rng.d - INTERVAL 1 DAY AND m.local_ts < rng.d
  UNION ALL
  SELECT m.*, 'hour' AS kind FROM matched m, rng WHERE m.local_ts >= rng.h - INTERVAL 1 HOUR AND m.local_ts < rng.h
),
rseg AS (
  SELECT kind, store_id, local_date, shift_start_us, shift_end_us, status,
         coalesce(lead(local_time_us) OVER w, shift_end_us)
           - CASE WHEN row_number() OVER w = 1 THEN shift_start_us ELSE local_time_us END AS dur
  FROM tagged
  WINDOW w AS (PARTITION BY kind, store_id, local_date, shift_start_us, shift_end_us ORDER BY local_time_us, poll_id)
),
rshift AS (
  SELECT kind, store_id, local_date, shift_start_us, shift_end_us,
         sum(CASE WHEN status = 'active' THEN dur ELSE 0 END) AS up
  FROM rseg GROUP BY ALL
),
rstore AS (
  SELECT kind, store_id,
    CASE WHEN kind = 'hour' THEN least(sum(least(up, 3600000000)), 3600000000) ELSE sum(up) END AS up,
    CASE WHEN kind = 'hour'
         THEN least(sum(least(shift_end_us - shift_start_us, 3600000000) - least(up, 3600000000)), 3600000000)
         ELSE sum(shift_end_us - shift_start_us - up) END AS down
  FROM rshift GROUP BY kind, store_id
),
report AS (
  SELECT store_id,
    CAST(max(up) FILTER (WHERE kind = 'hour') AS BIGINT) AS uptime_last_hour,
    CAST(max(up) FILTER (WHERE kind = 'day') AS BIGINT) AS uptime_last_day,
    CAST(max(up) FILTER (WHERE kind = 'week') AS BIGINT) AS uptime_last_week,
    CAST(max(down) FILTER (WHERE kind = 'hour') AS BIGINT) AS downtime_last_hour,
    CAST(max(down) FILTER (WHERE kind = 'day') AS BIGINT) AS downtime_last_day,
    CAST(max(down) FILTER (WHERE kind = 'week') AS BIGINT) AS downtime_last_week
  FROM rstore GROUP BY store_id
)
