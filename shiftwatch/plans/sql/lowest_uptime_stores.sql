-- The hundred stores with the lowest last-week uptime share.
WITH {shared}, {report},
w AS (
  SELECT store_id, uptime_last_week / (uptime_last_week + downtime_last_week) AS week_ratio, uptime_last_week, downtime_last_week
  FROM report WHERE uptime_last_week IS NOT NULL AND downtime_last_week IS NOT NULL AND uptime_last_week + downtime_last_week > 0
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY week_ratio, store_id) AS INTEGER) AS rank,
         store_id, week_ratio, uptime_last_week, downtime_last_week
  FROM w
) WHERE rank <= 100
