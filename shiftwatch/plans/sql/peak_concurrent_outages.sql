-- Per UTC date: the most stores that were down at once, since when, and for how long in all.
WITH {shared},
instants AS (SELECT store_id, timestamp_utc AS t, arg_max(status, poll_id) AS status FROM clean_polls WHERE timestamp_utc < '2024-03-15' GROUP BY ALL),
spans AS (SELECT t, coalesce(lead(t) OVER (PARTITION BY store_id ORDER BY t), TIMESTAMP '2024-03-15') AS u, status FROM instants),
days AS (SELECT unnest(generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-14', INTERVAL 1 DAY)) AS d),
steps AS (
  SELECT t, 1 AS step FROM spans WHERE status = 'inactive'
  UNION ALL SELECT u, -1 FROM spans WHERE status = 'inactive'
  UNION ALL SELECT d, 0 FROM days
),
levels AS (
  SELECT t, sum(sum(step)) OVER (ORDER BY t) AS stores, coalesce(lead(t) OVER (ORDER BY t), TIMESTAMP '2024-03-15') AS u
  FROM steps GROUP BY t
),
peaks AS (SELECT CAST(t AS DATE) AS utc_date, max(stores) AS stores FROM levels WHERE t >= '2024-03-01' AND t < '2024-03-15' GROUP BY ALL)
SELECT utc_date, CAST(stores AS BIGINT) AS peak_stores, min(t) AS peak_at, CAST(sum(epoch_us(u) - epoch_us(t)) AS BIGINT) AS peak_us
FROM levels JOIN peaks USING (stores) WHERE CAST(t AS DATE) = utc_date GROUP BY ALL
