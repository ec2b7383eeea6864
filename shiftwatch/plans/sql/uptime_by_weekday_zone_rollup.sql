-- Daily totals rolled up by (zone, weekday), by zone and overall.
WITH {shared},
d AS (
  SELECT coalesce(z.tz, 'America/Chicago') AS timezone_str, CAST(isodow(local_date) - 1 AS INTEGER) AS weekday,
         uptime_us, downtime_us
  FROM daily LEFT JOIN store_zone z USING (store_id)
)
SELECT CASE grouping(timezone_str, weekday) WHEN 0 THEN 'zone_weekday' WHEN 1 THEN 'zone' ELSE 'all' END AS level,
       timezone_str, weekday, count(*) AS store_days,
       CAST(sum(uptime_us) AS BIGINT) AS uptime_us, CAST(sum(downtime_us) AS BIGINT) AS downtime_us
FROM d GROUP BY ROLLUP (timezone_str, weekday)
