-- Days whose downtime exceeds the store's median by more than three median absolute deviations.
WITH {shared},
m AS (SELECT store_id, median(downtime_us) AS median_us FROM daily GROUP BY store_id),
d AS (SELECT daily.*, m.median_us FROM daily JOIN m USING (store_id)),
mad AS (SELECT store_id, median(abs(downtime_us - median_us)) AS mad_us FROM d GROUP BY store_id)
SELECT store_id, local_date, downtime_us, CAST(median_us AS DOUBLE) AS median_us, CAST(mad_us AS DOUBLE) AS mad_us
FROM d JOIN mad USING (store_id)
WHERE mad_us > 0 AND downtime_us > median_us + 3 * mad_us
