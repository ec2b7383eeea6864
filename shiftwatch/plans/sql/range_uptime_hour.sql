-- Hour-rule totals per store over local [2024-03-08 12:00, 13:00): shift and store totals capped at one hour.
WITH {shared},
in_range AS (
  SELECT * FROM matched
  WHERE local_ts >= TIMESTAMP '2024-03-08 12:00:00' AND local_ts < TIMESTAMP '2024-03-08 13:00:00'
),
seg AS (
  SELECT store_id, local_date, shift_start_us, shift_end_us, status,
         coalesce(lead(local_time_us) OVER w, shift_end_us)
           - CASE WHEN row_number() OVER w = 1 THEN shift_start_us ELSE local_time_us END AS dur
  FROM in_range
  WINDOW w AS (PARTITION BY store_id, local_date, shift_start_us, shift_end_us ORDER BY local_time_us, poll_id)
),
shifts AS (
  SELECT store_id, local_date, shift_start_us, shift_end_us,
         least(sum(CASE WHEN status = 'active' THEN dur ELSE 0 END), 3600000000) AS up,
         least(shift_end_us - shift_start_us, 3600000000) - least(sum(CASE WHEN status = 'active' THEN dur ELSE 0 END), 3600000000) AS down
  FROM seg GROUP BY store_id, local_date, shift_start_us, shift_end_us
)
SELECT store_id, CAST(least(sum(up), 3600000000) AS BIGINT) AS uptime_us,
       CAST(least(sum(down), 3600000000) AS BIGINT) AS downtime_us
FROM shifts GROUP BY store_id
