-- Weeks in which a store's uptime missed 95 %, and their share so far, over the autumn's polls.
WITH store_polls AS (SELECT * FROM store_polls_autumn), {shared},
weeks AS (
  SELECT store_id, CAST(date_trunc('week', local_date) AS DATE) AS week_start, sum(uptime_us) AS up, sum(uptime_us + downtime_us) AS total
  FROM daily GROUP BY ALL
),
measured AS (SELECT store_id, week_start, up / total AS ratio, up / total < 0.95 AS below_target FROM weeks WHERE total > 0)
SELECT *, count(*) OVER w AS weeks, CAST(count_if(below_target) OVER w AS BIGINT) AS weeks_below,
       count_if(below_target) OVER w / count(*) OVER w AS share_below
FROM measured WINDOW w AS (PARTITION BY store_id ORDER BY week_start)
