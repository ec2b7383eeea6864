-- Opening time per store and date that two equal polls in a row prove up or down, and the rest.
WITH {shared},
steps AS (
  SELECT *, lead(status) OVER w AS next_status, lead(local_time_us) OVER w - local_time_us AS gap
  FROM matched WINDOW w AS (PARTITION BY store_id, local_date, shift_start_us, shift_end_us ORDER BY local_time_us, poll_id)
),
shifts AS (
  SELECT store_id, local_date, shift_end_us - shift_start_us AS length,
         coalesce(sum(gap) FILTER (WHERE status = 'active' AND next_status = 'active'), 0) AS up,
         coalesce(sum(gap) FILTER (WHERE status = 'inactive' AND next_status = 'inactive'), 0) AS down
  FROM steps GROUP BY store_id, local_date, shift_start_us, shift_end_us
)
SELECT store_id, local_date, CAST(sum(up) AS BIGINT) AS proven_up_us, CAST(sum(down) AS BIGINT) AS proven_down_us,
       CAST(sum(length - up - down) AS BIGINT) AS assumed_us
FROM shifts GROUP BY ALL
