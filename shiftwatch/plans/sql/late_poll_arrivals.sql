-- Per store and UTC poll date: polls delivered more than an hour late and the worst delay.
WITH {shared},
l AS (SELECT *, epoch_us(received_at) - epoch_us(timestamp_utc) AS lag_us FROM clean_polls)
SELECT store_id, CAST(timestamp_utc AS DATE) AS poll_date, count(*) AS late_polls, CAST(max(lag_us) AS BIGINT) AS max_lag_us
FROM l WHERE lag_us > 3600000000 GROUP BY ALL
