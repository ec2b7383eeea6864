-- Daily uptime ratio per store with the mean of its trailing seven local dates.
WITH {shared},
r AS (
  SELECT store_id, local_date,
         CASE WHEN uptime_us + downtime_us <> 0 THEN uptime_us / (uptime_us + downtime_us) END AS ratio
  FROM daily
)
SELECT a.store_id, a.local_date, a.ratio,
       (SELECT avg(b.ratio) FROM r b WHERE b.store_id = a.store_id
          AND b.local_date BETWEEN a.local_date - INTERVAL 6 DAY AND a.local_date) AS trailing_7d_ratio
FROM r a
