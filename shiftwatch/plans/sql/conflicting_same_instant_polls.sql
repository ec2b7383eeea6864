-- Instants at which one store reported both statuses, and the status of the greatest poll_id there.
WITH {shared}
SELECT store_id, timestamp_utc, count(*) AS polls, arg_max(status, poll_id) AS prevailing_status
FROM clean_polls GROUP BY store_id, timestamp_utc
HAVING count(*) FILTER (WHERE status = 'active') > 0 AND count(*) FILTER (WHERE status = 'inactive') > 0
