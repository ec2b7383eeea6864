-- The run of half-hours with most active polls less inactive ones, per weekday of each store without hours.
WITH {shared},
slots AS (
  SELECT store_id, weekday, local_time_us // 1800000000 AS slot, sum(CASE status WHEN 'active' THEN 1 ELSE -1 END) AS score
  FROM local_polls WHERE store_id NOT IN (SELECT store_id FROM scheduled_stores) GROUP BY ALL
),
runs AS (SELECT a.range AS first, b.range AS last FROM range(48) a, range(48) b WHERE a.range <= b.range),
scores AS (SELECT store_id, weekday, first, last, sum(score) AS score FROM slots JOIN runs ON slot BETWEEN first AND last GROUP BY ALL)
SELECT store_id, weekday, first * 1800000000 AS open_start_us, (last + 1) * 1800000000 AS open_end_us, CAST(score AS BIGINT) AS score
FROM scores WHERE score > 0
QUALIFY row_number() OVER (PARTITION BY store_id, weekday ORDER BY score DESC, last - first DESC, first) = 1
