-- One as-of report per anchor date d (anchor d 00:00) for every d whose previous local day holds a poll.
WITH {shared},
anchors AS (SELECT DISTINCT CAST(local_date + INTERVAL 1 DAY AS DATE) AS anchor_date FROM local_polls),
wk AS (
  SELECT a.anchor_date, d.store_id,
    CAST(sum(d.uptime_us) AS BIGINT) AS uptime_last_week, CAST(sum(d.downtime_us) AS BIGINT) AS downtime_last_week,
    CAST(sum(d.uptime_us) FILTER (WHERE d.local_date = a.anchor_date - 1) AS BIGINT) AS uptime_last_day,
    CAST(sum(d.downtime_us) FILTER (WHERE d.local_date = a.anchor_date - 1) AS BIGINT) AS downtime_last_day
  FROM anchors a JOIN daily d ON d.local_date >= a.anchor_date - 7 AND d.local_date < a.anchor_date
  GROUP BY ALL
),
t AS (SELECT *, CAST(local_date + INTERVAL 1 DAY AS DATE) AS anchor_date FROM matched WHERE local_time_us >= 82800000000),
seg AS (
  SELECT anchor_date, store_id, local_date, shift_start_us, shift_end_us, status,
         coalesce(lead(local_time_us) OVER w, shift_end_us)
           - CASE WHEN row_number() OVER w = 1 THEN shift_start_us ELSE local_time_us END AS dur
  FROM t
  WINDOW w AS (PARTITION BY anchor_date, store_id, local_date, shift_start_us, shift_end_us ORDER BY local_time_us, poll_id)
),
sh AS (
  SELECT anchor_date, store_id, shift_start_us, shift_end_us,
         least(sum(CASE WHEN status = 'active' THEN dur ELSE 0 END), 3600000000) AS up
  FROM seg GROUP BY anchor_date, store_id, local_date, shift_start_us, shift_end_us
),
hr AS (
  SELECT anchor_date, store_id, CAST(least(sum(up), 3600000000) AS BIGINT) AS uptime_last_hour,
         CAST(least(sum(least(shift_end_us - shift_start_us, 3600000000) - up), 3600000000) AS BIGINT) AS downtime_last_hour
  FROM sh GROUP BY anchor_date, store_id
)
SELECT coalesce(wk.anchor_date, hr.anchor_date) AS anchor_date, coalesce(wk.store_id, hr.store_id) AS store_id,
       hr.uptime_last_hour, wk.uptime_last_day, wk.uptime_last_week,
       hr.downtime_last_hour, wk.downtime_last_day, wk.downtime_last_week
FROM wk FULL JOIN hr ON wk.anchor_date = hr.anchor_date AND wk.store_id = hr.store_id
