-- Minutes per zone and date that some status covers, and those that only outages cover.
WITH {shared},
touched AS (
  SELECT timezone_str, s.local_date, s.status, unnest(range(seg_start_us // 60000000, (seg_end_us + 59999999) // 60000000)) AS minute
  FROM segments s JOIN local_polls USING (poll_id) WHERE seg_end_us > seg_start_us
),
minutes AS (SELECT timezone_str, local_date, minute, bool_or(status = 'active') AS up FROM touched GROUP BY ALL)
SELECT timezone_str, local_date, count(*) AS observed_minutes, CAST(count_if(NOT up) AS BIGINT) AS outage_minutes FROM minutes GROUP BY ALL
