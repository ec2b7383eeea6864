-- Each store's last known status at 2024-03-10 12:00:00 UTC.
WITH {shared}
SELECT store_id, poll_id, timestamp_utc, status,
       CAST(epoch_us(TIMESTAMP '2024-03-10 12:00:00') - epoch_us(timestamp_utc) AS BIGINT) AS age_us
FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY timestamp_utc DESC, poll_id DESC) AS rk
  FROM clean_polls WHERE timestamp_utc <= TIMESTAMP '2024-03-10 12:00:00'
) WHERE rk = 1
