-- The documented report in whole minutes (hour) or hours (day, week): microseconds rounded to seconds, then truncated.
WITH {shared}, {report}
SELECT store_id,
  CAST(round(CAST(uptime_last_hour AS DECIMAL(20,0)) / 1000000, 0) AS BIGINT) // 60 AS "uptime_last_hour(in minutes)",
  CAST(round(CAST(uptime_last_day AS DECIMAL(20,0)) / 1000000, 0) AS BIGINT) // 3600 AS "uptime_last_day(in hours)",
  CAST(round(CAST(uptime_last_week AS DECIMAL(20,0)) / 1000000, 0) AS BIGINT) // 3600 AS "uptime_last_week(in hours)",
  CAST(round(CAST(downtime_last_hour AS DECIMAL(20,0)) / 1000000, 0) AS BIGINT) // 60 AS "downtime_last_hour(in minutes)",
  CAST(round(CAST(downtime_last_day AS DECIMAL(20,0)) / 1000000, 0) AS BIGINT) // 3600 AS "downtime_last_day(in hours)",
  CAST(round(CAST(downtime_last_week AS DECIMAL(20,0)) / 1000000, 0) AS BIGINT) // 3600 AS "downtime_last_week(in hours)"
FROM report
