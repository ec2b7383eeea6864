-- Per store in the raw feed: rows, distinct polls, copies, invalid polls, tie instants, late and early polls.
WITH {shared},
raw AS (
  SELECT store_id, count(*) AS total_rows, count(DISTINCT poll_id) AS distinct_polls,
         count(DISTINCT CASE WHEN timestamp_utc IS NULL OR status IS NULL OR status NOT IN ('active', 'inactive') THEN poll_id END) AS invalid_polls
  FROM store_polls GROUP BY store_id
),
clean AS (
  SELECT store_id,
         count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(timestamp_utc) > 3600000000) AS late_polls,
         count(*) FILTER (WHERE received_at < timestamp_utc) AS early_polls
  FROM clean_polls GROUP BY store_id
),
ties AS (
  SELECT store_id, count(*) AS tie_instants FROM (
    SELECT store_id, timestamp_utc FROM clean_polls GROUP BY ALL HAVING count(DISTINCT status) = 2
  ) GROUP BY store_id
)
SELECT r.store_id, r.total_rows, r.distinct_polls, r.total_rows - r.distinct_polls AS copies, r.invalid_polls,
       CAST(coalesce(t.tie_instants, 0) AS BIGINT) AS tie_instants,
       CAST(coalesce(c.late_polls, 0) AS BIGINT) AS late_polls,
       CAST(coalesce(c.early_polls, 0) AS BIGINT) AS early_polls
FROM raw r LEFT JOIN clean c USING (store_id) LEFT JOIN ties t USING (store_id)
