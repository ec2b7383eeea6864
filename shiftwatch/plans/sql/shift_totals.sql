-- Uptime and downtime of every observed shift over the whole history.
WITH {shared}
SELECT store_id, local_date, shift_start_us, shift_end_us, polls, uptime_us,
       shift_end_us - shift_start_us - uptime_us AS downtime_us
FROM shift_totals
