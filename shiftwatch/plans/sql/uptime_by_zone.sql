-- The report rolled up by each store's effective zone.
WITH {shared}, {report}
SELECT coalesce(z.tz, 'America/Chicago') AS timezone_str, count(*) AS stores,
       count(*) FILTER (WHERE uptime_last_week IS NOT NULL AND downtime_last_week IS NOT NULL) AS week_stores,
       CAST(coalesce(sum(uptime_last_week), 0) AS BIGINT) AS uptime_week_us,
       CAST(coalesce(sum(downtime_last_week), 0) AS BIGINT) AS downtime_week_us,
       CAST(coalesce(sum(uptime_last_day), 0) AS BIGINT) AS uptime_day_us,
       CAST(coalesce(sum(downtime_last_day), 0) AS BIGINT) AS downtime_day_us
FROM report r LEFT JOIN store_zone z USING (store_id)
GROUP BY 1
