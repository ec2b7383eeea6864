-- Pairs of intervals of one store and weekday that share a positive length.
WITH {shared}
SELECT a.store_id, a.day, a.shift_start_us AS a_start_us, a.shift_end_us AS a_end_us,
       b.shift_start_us AS b_start_us, b.shift_end_us AS b_end_us,
       least(a.shift_end_us, b.shift_end_us) - greatest(a.shift_start_us, b.shift_start_us) AS overlap_us
FROM intervals a JOIN intervals b
  ON a.store_id = b.store_id AND a.day = b.day
 AND (a.shift_start_us < b.shift_start_us OR (a.shift_start_us = b.shift_start_us AND a.shift_end_us < b.shift_end_us))
WHERE least(a.shift_end_us, b.shift_end_us) - greatest(a.shift_start_us, b.shift_start_us) > 0
