-- Active and inactive segment time per store, local date and clock hour, clipped to the hour.
WITH {shared},
hrs AS (SELECT range AS hour FROM range(0, 24)),
parts AS (
  SELECT s.store_id, s.local_date, h.hour, s.status,
         least(s.seg_end_us, (h.hour + 1) * 3600000000) - greatest(s.seg_start_us, h.hour * 3600000000) AS shared_us
  FROM segments s JOIN hrs h
    ON s.seg_start_us < (h.hour + 1) * 3600000000 AND s.seg_end_us > h.hour * 3600000000
)
SELECT store_id, local_date, CAST(hour AS INTEGER) AS hour,
       CAST(sum(CASE WHEN status = 'active' THEN shared_us ELSE 0 END) AS BIGINT) AS uptime_us,
       CAST(sum(CASE WHEN status = 'inactive' THEN shared_us ELSE 0 END) AS BIGINT) AS downtime_us
FROM parts WHERE shared_us > 0 GROUP BY ALL
