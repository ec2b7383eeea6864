-- Invalid polls, one per poll_id, with the first reason that applies.
SELECT DISTINCT poll_id, store_id, status,
       CASE WHEN timestamp_utc IS NULL THEN 'null_timestamp'
            WHEN status IS NULL THEN 'null_status'
            ELSE 'bad_status' END AS reason
FROM store_polls
WHERE timestamp_utc IS NULL OR status IS NULL OR status NOT IN ('active', 'inactive')
