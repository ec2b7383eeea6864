-- Stores silent for more than six hours before the fleet's latest poll.
WITH {shared},
latest AS (SELECT max(timestamp_utc) AS t FROM clean_polls),
last_poll AS (
  SELECT store_id, arg_max(timestamp_utc, (timestamp_utc, poll_id)) AS last_poll_at,
         arg_max(status, (timestamp_utc, poll_id)) AS last_status
  FROM clean_polls GROUP BY store_id
)
SELECT store_id, last_poll_at, last_status,
       CAST(epoch_us((SELECT t FROM latest)) - epoch_us(last_poll_at) AS BIGINT) AS silence_us
FROM last_poll
WHERE epoch_us((SELECT t FROM latest)) - epoch_us(last_poll_at) > 21600000000
