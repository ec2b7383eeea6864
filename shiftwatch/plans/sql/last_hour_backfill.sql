-- Capped last-hour figures for every whole local hour that holds a poll.
WITH {shared},
t AS (SELECT *, date_trunc('hour', local_ts) + INTERVAL 1 HOUR AS hour_end FROM matched),
seg AS (
  SELECT hour_end, store_id, local_date, shift_start_us, shift_end_us, status,
         coalesce(lead(local_time_us) OVER w, shift_end_us)
           - CASE WHEN row_number() OVER w = 1 THEN shift_start_us ELSE local_time_us END AS dur
  FROM t
  WINDOW w AS (PARTITION BY hour_end, store_id, local_date, shift_start_us, shift_end_us ORDER BY local_time_us, poll_id)
),
sh AS (
  SELECT hour_end, store_id, shift_start_us, shift_end_us,
         least(sum(CASE WHEN status = 'active' THEN dur ELSE 0 END), 3600000000) AS up
  FROM seg GROUP BY hour_end, store_id, local_date, shift_start_us, shift_end_us
)
SELECT hour_end, store_id, CAST(least(sum(up), 3600000000) AS BIGINT) AS uptime_us,
       CAST(least(sum(least(shift_end_us - shift_start_us, 3600000000) - up), 3600000000) AS BIGINT) AS downtime_us
FROM sh GROUP BY hour_end, store_id
