-- Shared definitions for the DuckDB statements in this folder: clean polls,
-- effective zones, localized polls, valid opening intervals and the
-- poll-to-shift matches, written straight from the rules and unfused.
clean_polls AS (
  SELECT DISTINCT poll_id, store_id, timestamp_utc, status, received_at
  FROM store_polls
  WHERE timestamp_utc IS NOT NULL AND status IN ('active', 'inactive')
),
known_zones AS (
  SELECT DISTINCT store_id, timezone_str FROM store_zones
  WHERE timezone_str IN (SELECT name FROM pg_timezone_names())
),
store_zone AS (
  SELECT store_id, count(*) AS zone_names,
         CASE WHEN count(*) = 1 THEN min(timezone_str) END AS tz
  FROM known_zones GROUP BY store_id
),
localized AS (
  SELECT p.poll_id, p.store_id, p.status, p.timestamp_utc, p.received_at,
         coalesce(z.tz, 'America/Chicago') AS timezone_str,
         timezone(coalesce(z.tz, 'America/Chicago'), timezone('UTC', p.timestamp_utc)) AS local_ts
  FROM clean_polls p LEFT JOIN store_zone z USING (store_id)
),
local_polls AS (
  SELECT *, CAST(local_ts AS DATE) AS local_date,
         CAST(epoch_us(local_ts) - epoch_us(date_trunc('day', local_ts)) AS BIGINT) AS local_time_us,
         CAST(isodow(local_ts) - 1 AS INTEGER) AS weekday
  FROM localized
),
hours_rows AS (
  SELECT DISTINCT store_id, day,
    (CAST(substr(start_time_local, 1, 2) AS BIGINT) * 3600 + CAST(substr(start_time_local, 4, 2) AS BIGINT) * 60
      + CAST(substr(start_time_local, 7, 2) AS BIGINT)) * 1000000 AS s,
    (CAST(substr(end_time_local, 1, 2) AS BIGINT) * 3600 + CAST(substr(end_time_local, 4, 2) AS BIGINT) * 60
      + CAST(substr(end_time_local, 7, 2) AS BIGINT)) * 1000000 AS e
  FROM store_hours
  WHERE day BETWEEN 0 AND 6
    AND regexp_full_match(start_time_local, '([01][0-9]|2[0-4]):[0-5][0-9]:[0-5][0-9]') AND start_time_local <= '24:00:00'
    AND regexp_full_match(end_time_local, '([01][0-9]|2[0-4]):[0-5][0-9]:[0-5][0-9]') AND end_time_local <= '24:00:00'
),
intervals AS (
  SELECT store_id, day, s AS shift_start_us, CASE WHEN e < s THEN 86400000000 ELSE e END AS shift_end_us FROM hours_rows
  UNION
  SELECT store_id, (day + 1) % 7, 0, e FROM hours_rows WHERE e < s
),
scheduled_stores AS (SELECT DISTINCT store_id FROM intervals),
matched AS (
  SELECT p.poll_id, p.store_id, p.status, p.local_ts, p.local_date, p.local_time_us, v.shift_start_us, v.shift_end_us
  FROM local_polls p JOIN intervals v
    ON v.store_id = p.store_id AND v.day = p.weekday
   AND ((p.local_time_us >= v.shift_start_us AND p.local_time_us < v.shift_end_us) OR p.local_time_us = v.shift_start_us)
  UNION ALL
  SELECT p.poll_id, p.store_id, p.status, p.local_ts, p.local_date, p.local_time_us, 0, 86400000000
  FROM local_polls p WHERE p.store_id NOT IN (SELECT store_id FROM scheduled_stores)
)
,
segments AS (
  SELECT store_id, local_date, shift_start_us, shift_end_us, poll_id, status,
         CASE WHEN row_number() OVER w = 1 THEN shift_start_us ELSE local_time_us END AS seg_start_us,
         coalesce(lead(local_time_us) OVER w, shift_end_us) AS seg_end_us
  FROM matched
  WINDOW w AS (PARTITION BY store_id, local_date, shift_start_us, shift_end_us ORDER BY local_time_us, poll_id)
),
shift_totals AS (
  SELECT store_id, local_date, shift_start_us, shift_end_us, count(*) AS polls,
         CAST(sum(CASE WHEN status = 'active' THEN seg_end_us - seg_start_us ELSE 0 END) AS BIGINT) AS uptime_us
  FROM segments GROUP BY ALL
),
daily AS (
  SELECT store_id, local_date, count(*) AS shifts, CAST(sum(uptime_us) AS BIGINT) AS uptime_us,
         CAST(sum(shift_end_us - shift_start_us - uptime_us) AS BIGINT) AS downtime_us
  FROM shift_totals GROUP BY ALL
),
ordered_polls AS (
  SELECT poll_id, store_id, timestamp_utc, status, received_at,
         lag(poll_id) OVER w AS prev_poll_id, lag(status) OVER w AS prev_status,
         lag(timestamp_utc) OVER w AS prev_ts,
         row_number() OVER w AS ordinal
  FROM clean_polls
  WINDOW w AS (PARTITION BY store_id ORDER BY timestamp_utc, poll_id)
)
