-- Business-hours uptime and downtime per store over local [2024-03-04, 2024-03-11).
WITH {shared},
in_range AS (
  SELECT * FROM matched
  WHERE local_ts >= TIMESTAMP '2024-03-04 00:00:00' AND local_ts < TIMESTAMP '2024-03-11 00:00:00'
),
range_segments AS (
  SELECT store_id, local_date, shift_start_us, shift_end_us, status,
         coalesce(lead(local_time_us) OVER w, shift_end_us)
           - CASE WHEN row_number() OVER w = 1 THEN shift_start_us ELSE local_time_us END AS dur
  FROM in_range
  WINDOW w AS (PARTITION BY store_id, local_date, shift_start_us, shift_end_us ORDER BY local_time_us, poll_id)
),
shifts AS (
  SELECT store_id, local_date, shift_start_us, shift_end_us,
         sum(CASE WHEN status = 'active' THEN dur ELSE 0 END) AS up
  FROM range_segments GROUP BY ALL
)
SELECT store_id, CAST(sum(up) AS BIGINT) AS uptime_us,
       CAST(sum(shift_end_us - shift_start_us - up) AS BIGINT) AS downtime_us
FROM shifts GROUP BY store_id
