-- The latest local poll time and the week, day and hour ranges derived from it.
WITH {shared},
a AS (SELECT max(local_ts) AS anchor FROM local_polls),
b AS (SELECT anchor, date_trunc('day', anchor) AS d, date_trunc('hour', anchor) AS h FROM a WHERE anchor IS NOT NULL)
SELECT 'week' AS kind, anchor, d - INTERVAL 7 DAY AS range_start, d AS range_end FROM b
UNION ALL SELECT 'day', anchor, d - INTERVAL 1 DAY, d FROM b
UNION ALL SELECT 'hour', anchor, h - INTERVAL 1 HOUR, h FROM b
