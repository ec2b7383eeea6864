-- The clean polls table: each valid poll once.
WITH {shared}
SELECT poll_id, store_id, timestamp_utc, status, received_at FROM clean_polls
