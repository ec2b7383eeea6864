-- Maximal runs of consecutive inactive polls per store.
WITH {shared},
runs AS (
  SELECT *, sum(CASE WHEN status = 'inactive' AND coalesce(prev_status, 'active') <> 'inactive' THEN 1 ELSE 0 END)
              OVER (PARTITION BY store_id ORDER BY ordinal) AS run_no
  FROM ordered_polls
),
eps AS (
  SELECT store_id, run_no, min(ordinal) AS first_ord, count(*) AS inactive_polls
  FROM runs WHERE status = 'inactive' GROUP BY store_id, run_no
)
SELECT e.store_id, s.poll_id AS start_poll_id, s.timestamp_utc AS started_at, n.timestamp_utc AS ended_at,
       e.inactive_polls, CAST(epoch_us(n.timestamp_utc) - epoch_us(s.timestamp_utc) AS BIGINT) AS duration_us
FROM eps e
JOIN ordered_polls s ON s.store_id = e.store_id AND s.ordinal = e.first_ord
LEFT JOIN ordered_polls n ON n.store_id = e.store_id AND n.ordinal = e.first_ord + e.inactive_polls
