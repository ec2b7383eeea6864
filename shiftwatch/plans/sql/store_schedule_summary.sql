-- Per store and weekday: interval count, listed time (overlaps in full) and real opening time (union).
WITH {shared},
pts AS (
  SELECT store_id, day, shift_start_us AS t FROM intervals WHERE shift_end_us > shift_start_us
  UNION SELECT store_id, day, shift_end_us FROM intervals WHERE shift_end_us > shift_start_us
),
pieces AS (
  SELECT store_id, day, t AS a, lead(t) OVER (PARTITION BY store_id, day ORDER BY t) AS b FROM pts
),
covered AS (
  SELECT p.store_id, p.day, sum(p.b - p.a) AS open_us FROM pieces p
  WHERE p.b IS NOT NULL AND EXISTS (
    SELECT 1 FROM intervals v WHERE v.store_id = p.store_id AND v.day = p.day
      AND v.shift_start_us <= p.a AND v.shift_end_us >= p.b)
  GROUP BY ALL
)
SELECT v.store_id, v.day, count(*) AS intervals,
       CAST(sum(v.shift_end_us - v.shift_start_us) AS BIGINT) AS scheduled_us,
       CAST(coalesce(any_value(c.open_us), 0) AS BIGINT) AS open_us
FROM intervals v LEFT JOIN covered c USING (store_id, day)
GROUP BY v.store_id, v.day
