-- For every polled store: known zone names, effective zone, valid hours rows and the open-all-week flag.
WITH {shared},
stores AS (SELECT DISTINCT store_id FROM store_polls),
h AS (
  SELECT store_id, count(*) AS hours_rows FROM (
    SELECT DISTINCT store_id, day, start_time_local, end_time_local FROM store_hours
    WHERE day BETWEEN 0 AND 6
      AND regexp_full_match(start_time_local, '([01][0-9]|2[0-4]):[0-5][0-9]:[0-5][0-9]') AND start_time_local <= '24:00:00'
      AND regexp_full_match(end_time_local, '([01][0-9]|2[0-4]):[0-5][0-9]:[0-5][0-9]') AND end_time_local <= '24:00:00'
  ) GROUP BY store_id
)
SELECT s.store_id, CAST(coalesce(z.zone_names, 0) AS BIGINT) AS zone_names,
       coalesce(z.tz, 'America/Chicago') AS effective_zone,
       CAST(coalesce(h.hours_rows, 0) AS BIGINT) AS hours_rows,
       coalesce(h.hours_rows, 0) = 0 AS open_all_week
FROM stores s LEFT JOIN store_zone z USING (store_id) LEFT JOIN h USING (store_id)
