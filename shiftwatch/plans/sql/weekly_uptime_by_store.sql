-- Business-hours uptime and downtime per store and local week starting Monday.
WITH {shared}
SELECT store_id, CAST(local_date - CAST(isodow(local_date) - 1 AS INTEGER) AS DATE) AS week_start,
       count(*) AS days, CAST(sum(uptime_us) AS BIGINT) AS uptime_us, CAST(sum(downtime_us) AS BIGINT) AS downtime_us
FROM daily GROUP BY ALL
