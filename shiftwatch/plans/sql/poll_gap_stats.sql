-- Per store polling cadence: count, first and last poll, longest gap and mean spacing.
WITH {shared}
SELECT store_id, count(*) AS polls, min(timestamp_utc) AS first_poll_at, max(timestamp_utc) AS last_poll_at,
       CAST(CASE WHEN count(*) > 1 THEN max(epoch_us(timestamp_utc) - epoch_us(prev_ts)) END AS BIGINT) AS max_gap_us,
       CASE WHEN count(*) > 1 THEN (epoch_us(max(timestamp_utc)) - epoch_us(min(timestamp_utc))) / (count(*) - 1) END AS mean_gap_us
FROM ordered_polls GROUP BY store_id
