-- Each store's longest finished outage episode.
WITH {shared},
runs AS (
  SELECT *, sum(CASE WHEN status = 'inactive' AND coalesce(prev_status, 'active') <> 'inactive' THEN 1 ELSE 0 END)
              OVER (PARTITION BY store_id ORDER BY ordinal) AS run_no
  FROM ordered_polls
),
eps AS (
  SELECT store_id, run_no, min(ordinal) AS first_ord, count(*) AS n
  FROM runs WHERE status = 'inactive' GROUP BY store_id, run_no
),
full_eps AS (
  SELECT e.store_id, s.poll_id AS start_poll_id, s.timestamp_utc AS started_at, x.timestamp_utc AS ended_at,
         CAST(epoch_us(x.timestamp_utc) - epoch_us(s.timestamp_utc) AS BIGINT) AS duration_us
  FROM eps e
  JOIN ordered_polls s ON s.store_id = e.store_id AND s.ordinal = e.first_ord
  JOIN ordered_polls x ON x.store_id = e.store_id AND x.ordinal = e.first_ord + e.n
)
SELECT store_id, start_poll_id, started_at, ended_at, duration_us FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY duration_us DESC, started_at, start_poll_id) AS rk
  FROM full_eps
) WHERE rk = 1
