-- Scheduled shifts of polled stores on local dates 2024-02-29 to 2024-03-15 that received no poll.
WITH {shared},
stores AS (SELECT DISTINCT store_id FROM clean_polls),
dates AS (SELECT CAST(unnest(generate_series(DATE '2024-02-29', DATE '2024-03-15', INTERVAL 1 DAY)) AS DATE) AS local_date),
sched AS (
  SELECT s.store_id, d.local_date, v.shift_start_us, v.shift_end_us
  FROM stores s JOIN dates d ON true JOIN intervals v ON v.store_id = s.store_id AND v.day = isodow(d.local_date) - 1
  UNION ALL
  SELECT s.store_id, d.local_date, 0, 86400000000
  FROM stores s JOIN dates d ON true WHERE s.store_id NOT IN (SELECT store_id FROM scheduled_stores)
)
SELECT * FROM sched
EXCEPT
SELECT store_id, local_date, shift_start_us, shift_end_us FROM matched
