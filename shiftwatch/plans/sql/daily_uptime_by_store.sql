-- Business-hours uptime and downtime per store and local date.
WITH {shared}
SELECT store_id, local_date, shifts, uptime_us, downtime_us FROM daily
