-- Each store's weekly schedule as disjoint, non-touching opening intervals per weekday.
WITH {shared},
pos AS (SELECT * FROM intervals WHERE shift_end_us > shift_start_us),
marks AS (
  SELECT store_id, day, shift_start_us, shift_end_us,
         CASE WHEN shift_start_us <= max(shift_end_us) OVER (PARTITION BY store_id, day ORDER BY shift_start_us, shift_end_us
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS new_island
  FROM pos
),
isl AS (
  SELECT *, sum(new_island) OVER (PARTITION BY store_id, day ORDER BY shift_start_us, shift_end_us
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM marks
)
SELECT store_id, day, min(shift_start_us) AS open_start_us, max(shift_end_us) AS open_end_us
FROM isl GROUP BY store_id, day, island
