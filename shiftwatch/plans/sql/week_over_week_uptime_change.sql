-- Change of each store's uptime share from local week [2024-03-01, 03-08) to [2024-03-08, 03-15).
WITH {shared},
s AS (
  SELECT store_id,
    sum(uptime_us) FILTER (WHERE local_date BETWEEN DATE '2024-03-08' AND DATE '2024-03-14') AS up_c,
    sum(shift_end_us - shift_start_us - uptime_us) FILTER (WHERE local_date BETWEEN DATE '2024-03-08' AND DATE '2024-03-14') AS down_c,
    sum(uptime_us) FILTER (WHERE local_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-07') AS up_p,
    sum(shift_end_us - shift_start_us - uptime_us) FILTER (WHERE local_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-07') AS down_p
  FROM shift_totals GROUP BY store_id
),
r AS (
  SELECT store_id,
    CASE WHEN up_p + down_p > 0 THEN up_p / (up_p + down_p) END AS ratio_previous,
    CASE WHEN up_c + down_c > 0 THEN up_c / (up_c + down_c) END AS ratio_current
  FROM s
)
SELECT store_id, ratio_previous, ratio_current, ratio_current - ratio_previous AS ratio_change
FROM r WHERE ratio_previous IS NOT NULL AND ratio_current IS NOT NULL
