-- Distinct hours rows that are malformed or overnight, with the first reason that applies.
WITH r AS (
  SELECT DISTINCT store_id, day, start_time_local, end_time_local,
    coalesce(regexp_full_match(start_time_local, '([01][0-9]|2[0-4]):[0-5][0-9]:[0-5][0-9]') AND start_time_local <= '24:00:00', false) AS s_ok,
    coalesce(regexp_full_match(end_time_local, '([01][0-9]|2[0-4]):[0-5][0-9]:[0-5][0-9]') AND end_time_local <= '24:00:00', false) AS e_ok
  FROM store_hours
)
SELECT store_id, day, start_time_local, end_time_local,
  CASE WHEN day IS NULL THEN 'null_day'
       WHEN day NOT BETWEEN 0 AND 6 THEN 'bad_day'
       WHEN NOT s_ok THEN 'bad_start'
       WHEN NOT e_ok THEN 'bad_end'
       WHEN end_time_local < start_time_local THEN 'overnight' END AS reason
FROM r
WHERE day IS NULL OR day NOT BETWEEN 0 AND 6 OR NOT s_ok OR NOT e_ok OR end_time_local < start_time_local
