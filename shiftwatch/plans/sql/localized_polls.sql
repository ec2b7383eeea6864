-- Every clean poll with its effective zone and local wall-clock fields.
WITH {shared}
SELECT poll_id, store_id, status, timestamp_utc, timezone_str, local_ts, local_date, local_time_us, weekday
FROM local_polls
