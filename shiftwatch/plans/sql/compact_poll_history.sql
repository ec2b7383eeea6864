-- Polls from 2024-03-13 on, and earlier ones that begin a shift or change its status.
WITH {shared},
news AS (
  SELECT poll_id FROM matched WHERE local_date < DATE '2024-03-13'
  WINDOW w AS (PARTITION BY store_id, local_date, shift_start_us, shift_end_us ORDER BY local_time_us, poll_id)
  QUALIFY lag(status) OVER w IS DISTINCT FROM status
)
SELECT poll_id, store_id, timestamp_utc, status, received_at FROM local_polls
WHERE local_date >= DATE '2024-03-13' OR poll_id IN (SELECT poll_id FROM news)
