-- Every poll whose status differs from the store's previous poll in (timestamp_utc, poll_id) order.
WITH {shared}
SELECT store_id, poll_id, timestamp_utc, prev_poll_id AS previous_poll_id, prev_status AS from_status, status AS to_status
FROM ordered_polls WHERE prev_status <> status
