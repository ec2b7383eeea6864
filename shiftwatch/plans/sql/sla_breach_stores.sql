-- Stores whose last-week uptime share is below 0.95, with their last-day share.
WITH {shared}, {report},
w AS (
  SELECT store_id,
    CASE WHEN uptime_last_week + downtime_last_week > 0 THEN uptime_last_week / (uptime_last_week + downtime_last_week) END AS week_ratio,
    CASE WHEN uptime_last_day + downtime_last_day > 0 THEN uptime_last_day / (uptime_last_day + downtime_last_day) END AS day_ratio
  FROM report
)
SELECT store_id, week_ratio, day_ratio FROM w WHERE week_ratio < 0.95
