-- Zone rows that cannot serve as a store's zone, with the first reason that applies.
WITH {shared},
pairs AS (SELECT DISTINCT store_id, timezone_str FROM store_zones)
SELECT p.store_id, p.timezone_str,
  CASE WHEN p.timezone_str IS NULL THEN 'null_zone'
       WHEN p.timezone_str NOT IN (SELECT name FROM pg_timezone_names()) THEN 'unknown_zone'
       ELSE 'conflict' END AS reason
FROM pairs p LEFT JOIN store_zone z USING (store_id)
WHERE p.timezone_str IS NULL
   OR p.timezone_str NOT IN (SELECT name FROM pg_timezone_names())
   OR z.zone_names > 1
